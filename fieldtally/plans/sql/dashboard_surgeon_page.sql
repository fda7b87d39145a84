WITH payments AS (FROM fact_payments JOIN dim_surgeon USING (surgeon_key) WHERE payment_year = 2023),
items (visual, surgeon_key, label, total_usd) AS (
    SELECT 'surgeon', surgeon_key, surgeon_name, sum(payment_usd)::DECIMAL(24, 2) FROM payments GROUP BY ALL
    UNION ALL
    SELECT 'payment_type', NULL, payment_type, sum(payment_usd)::DECIMAL(24, 2) FROM payments GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY visual ORDER BY total_usd DESC) AS item_rank,
    100 * total_usd / (SELECT nullif(sum(payment_usd), 0) FROM payments) AS share_pct
FROM items
