WITH ranks AS (
    SELECT company_name, payment_year, sales_district, sum(payment_usd)::DECIMAL(24, 2) AS total_usd,
        rank() OVER (PARTITION BY company_name, payment_year ORDER BY total_usd DESC)::INT AS district_rank
    FROM {{market_facts}}
    GROUP BY company_name, payment_year, sales_district
)
SELECT *
FROM ranks
NATURAL LEFT JOIN (
    SELECT company_name, payment_year + 1 AS payment_year, sales_district, district_rank AS prior_year_rank FROM ranks
)
