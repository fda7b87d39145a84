WITH totals AS (
    SELECT sales_district, year::INT AS year,
        sum(if(payment_year = year, payment_usd, 0))::DECIMAL(24, 2) AS actual_usd,
        sum(if(payment_year = year - 1, payment_usd, 0))::DECIMAL(24, 2) AS prior_year_usd
    FROM (SELECT DISTINCT sales_district, unnest([2021, 2022, 2023]) AS year FROM dim_geography)
    LEFT JOIN (FROM {{market_facts}} WHERE is_focal) USING (sales_district)
    GROUP BY ALL
)
SELECT sales_district, year AS payment_year, actual_usd, prior_year_usd,
    (nullif(prior_year_usd, 0) * 1.08)::DECIMAL(28, 4) AS quota_usd, 100 * actual_usd / quota_usd AS attainment_pct,
    (actual_usd - quota_usd)::DECIMAL(28, 4) AS gap_usd,
    CASE
        WHEN actual_usd < quota_usd * 0.9 THEN 'Below Quota'
        WHEN actual_usd < quota_usd THEN 'Near Quota'
        WHEN actual_usd < quota_usd * 1.1 THEN 'At Quota'
        WHEN quota_usd IS NOT NULL THEN 'President''s Club'
    END AS tier
FROM totals
