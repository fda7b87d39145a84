SELECT payments.state, lower(rtrim(hospital_name, ' ')) AS hospital, sum(payment_usd)::DECIMAL(24, 2) AS total_usd,
    sum(if(is_focal, payment_usd, 0))::DECIMAL(24, 2) AS focal_usd, count(DISTINCT surgeon_key) AS surgeons,
    rank() OVER (PARTITION BY payments.state ORDER BY total_usd DESC)::INT AS state_rank
FROM {{market_facts}} AS payments JOIN dim_surgeon USING (surgeon_key)
WHERE payment_year = 2023 AND hospital <> ''
GROUP BY 1, 2
