SELECT count(*) AS fact_rows, count(*) - count(record_id) AS null_id_rows,
    count(DISTINCT record_id) FILTER (surplus) AS duplicated_ids, count(*) FILTER (surplus) AS excess_rows,
    coalesce(sum(payment_usd) FILTER (surplus), 0)::DECIMAL(24, 2) AS excess_usd
FROM (
    SELECT *,
        record_id IS NOT NULL AND row_number() OVER (PARTITION BY record_id ORDER BY payment_usd DESC) > 1 AS surplus
    FROM fact_payments
)
