WITH visits AS (
    SELECT npi, date_trunc('month', payment_date)::DATE AS valid_from,
        lower(rtrim(state, ' ')) AS state, lower(rtrim(city, ' ')) AS city
    FROM raw_payments
    WHERE regexp_full_match(npi, '[0-9]{10}') AND payment_date IS NOT NULL
),
months AS (
    SELECT * FROM visits WHERE state <> '' AND city <> '' GROUP BY npi, valid_from, state, city
    QUALIFY row_number() OVER (PARTITION BY npi, valid_from ORDER BY count(*) DESC, state, city) = 1
),
moves AS (
    FROM months QUALIFY [state, city] IS DISTINCT FROM lag([state, city]) OVER (PARTITION BY npi ORDER BY valid_from)
)
SELECT npi, (row_number() OVER stays)::INT AS version, state, city, valid_from, lead(valid_from) OVER stays AS valid_to
FROM moves
WINDOW stays AS (PARTITION BY npi ORDER BY valid_from)
