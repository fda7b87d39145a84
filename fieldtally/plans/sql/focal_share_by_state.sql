SELECT state, payment_year, sum(usd)::DECIMAL(24, 2) AS market_usd,
    sum(if(is_focal, usd, 0))::DECIMAL(24, 2) AS focal_usd, 100 * focal_usd / nullif(market_usd, 0) AS focal_share_pct,
    first(company_name ORDER BY usd DESC, company_name) FILTER (NOT is_focal) AS top_competitor,
    (max(usd) FILTER (NOT is_focal))::DECIMAL(24, 2) AS top_competitor_usd
FROM (SELECT state, payment_year, company_name, is_focal, sum(payment_usd) AS usd FROM {{market_facts}} GROUP BY ALL)
GROUP BY state, payment_year
