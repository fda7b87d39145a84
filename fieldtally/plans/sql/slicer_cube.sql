SELECT payment_year, company_name, region, sum(payment_usd)::DECIMAL(24, 2) AS total_usd, count(*) AS payment_records,
    count(DISTINCT surgeon_key) AS unique_surgeons
FROM {{market_facts}}
GROUP BY CUBE (payment_year, company_name, region)
HAVING count(*) > 0
