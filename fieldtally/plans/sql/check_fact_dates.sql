WITH checked AS (
    SELECT payment_key, date_key, payment_year, payment_month, payment_quarter, payment_usd,
        CASE
            WHEN date_key NOT IN (SELECT date_key FROM {{create_dimensions}}) THEN 'day'
            WHEN date_key // 10000 <> payment_year THEN 'year'
            WHEN date_key // 100 % 100 <> payment_month THEN 'month'
            WHEN (payment_month + 2) // 3 <> payment_quarter THEN 'quarter'
        END AS reason
    FROM fact_payments
)
FROM checked WHERE reason IS NOT NULL
