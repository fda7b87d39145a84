SELECT company_name, surgeon_key, sum(payment_usd)::DECIMAL(24, 2) AS total_paid, count(*) AS payment_count,
    count(DISTINCT payment_type) AS payment_type_count, max(payment_usd) AS largest_single_payment,
    min(full_date) AS first_payment_date, max(full_date) AS most_recent_payment,
    max(year * 12 + month) - min(year * 12 + month) AS relationship_months,
    rank() OVER (company ORDER BY total_paid DESC) AS national_rank,
    percent_rank() OVER (company ORDER BY total_paid) AS percentile_score
FROM {{dated_facts}} JOIN dim_company USING (company_key)
GROUP BY company_name, surgeon_key
WINDOW company AS (PARTITION BY company_name)
