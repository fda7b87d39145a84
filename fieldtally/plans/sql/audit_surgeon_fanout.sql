WITH names AS (
    SELECT description[1] AS name_key, description[5] AS state_key, count(*) AS surgeon_rows
    FROM {{described_surgeons}} GROUP BY ALL HAVING surgeon_rows > 1
),
loadable AS (
    SELECT description[1] AS name_key, description[5] AS state_key, payment_usd
    FROM {{screened_payments}} WHERE reason IS NULL
)
SELECT name_key, state, surgeon_rows, count(payment_usd) AS payments,
    count(payment_usd) * (surgeon_rows - 1) AS excess_rows,
    (coalesce(sum(payment_usd), 0) * (surgeon_rows - 1))::DECIMAL(24, 2) AS excess_usd
FROM names
LEFT JOIN loadable USING (name_key, state_key)
JOIN dim_geography ON state_key = lower(rtrim(state, ' '))
GROUP BY name_key, state, surgeon_rows
