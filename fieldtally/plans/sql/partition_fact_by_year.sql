SELECT payment_year, company_key, count(*) AS records, sum(payment_usd)::DECIMAL(24, 2) AS total_usd,
    min(date_key) AS min_date_key, max(date_key) AS max_date_key
FROM fact_payments
GROUP BY ALL
