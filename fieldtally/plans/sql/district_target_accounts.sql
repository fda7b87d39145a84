WITH payments AS (FROM {{market_facts}} JOIN dim_surgeon USING (surgeon_key) WHERE payment_year = 2023)
SELECT sales_district, surgeon_key, surgeon_name, sum(payment_usd)::DECIMAL(24, 2) AS competitor_usd,
    count(DISTINCT company_key)::INT AS competitors,
    rank() OVER (PARTITION BY sales_district ORDER BY competitor_usd DESC)::INT AS target_rank
FROM payments
WHERE surgeon_key NOT IN (SELECT surgeon_key FROM payments WHERE is_focal)
GROUP BY sales_district, surgeon_key, surgeon_name
QUALIFY target_rank <= 25
