SELECT payment_year, count(*) AS records, count(DISTINCT record_id) AS record_ids,
    coalesce(sum(payment_usd), 0)::DECIMAL(24, 2) AS total_usd
FROM (
    SELECT * FROM raw_payments WHERE payment_year IS DISTINCT FROM 2023
    UNION ALL
    SELECT * FROM {{clean_payments}} WHERE payment_year = 2023
)
GROUP BY ALL
