SELECT if(grouping(state) = 0, 'state', 'district') AS level, region, sales_district, state,
    sum(if(payment_year = 2023, payment_usd, 0))::DECIMAL(24, 2) AS total_usd,
    sum(if(payment_year = 2022, payment_usd, 0))::DECIMAL(24, 2) AS prior_year_usd,
    100 * (total_usd - prior_year_usd) / nullif(prior_year_usd, 0) AS yoy_growth_pct,
    100 * total_usd / nullif(1.08 * prior_year_usd, 0) AS attainment_pct
FROM dim_geography LEFT JOIN fact_payments USING (geo_key)
GROUP BY region, sales_district, ROLLUP (state)
