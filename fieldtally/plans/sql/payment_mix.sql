SELECT company_name, payment_year, payment_type, sum(payment_usd)::DECIMAL(24, 2) AS total_usd,
    count(*) AS payment_records,
    100 * total_usd / nullif(sum(total_usd) OVER (PARTITION BY company_name, payment_year), 0) AS share_pct
FROM fact_payments JOIN dim_company USING (company_key)
GROUP BY company_name, payment_year, payment_type
