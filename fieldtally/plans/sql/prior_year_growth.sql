SELECT company_name, sales_district, payment_month,
    sum(if(payment_year = 2023, payment_usd, 0))::DECIMAL(24, 2) AS total_usd,
    (sum(payment_usd) FILTER (payment_year = 2022))::DECIMAL(24, 2) AS prior_year_usd,
    (total_usd - prior_year_usd)::DECIMAL(24, 2) AS yoy_growth_usd,
    100 * yoy_growth_usd / nullif(prior_year_usd, 0) AS yoy_growth_pct
FROM {{market_facts}}
WHERE payment_year IN (2022, 2023)
GROUP BY company_name, sales_district, payment_month
