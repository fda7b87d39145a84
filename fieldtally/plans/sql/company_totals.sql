SELECT company_name, count(*) AS records, sum(payment_usd)::DECIMAL(24, 2) AS total_usd,
    count(DISTINCT surgeon_key) AS unique_surgeons
FROM fact_payments JOIN dim_company USING (company_key)
GROUP BY ALL
