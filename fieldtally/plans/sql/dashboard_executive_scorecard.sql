WITH totals AS (
    SELECT payment_year, company_name, sum(payment_usd)::DECIMAL(24, 2) AS total_usd,
        count(DISTINCT surgeon_key) AS unique_surgeons, sum(if(is_focal, payment_usd, 0)) AS focal_usd
    FROM fact_payments JOIN dim_company USING (company_key)
    GROUP BY payment_year, ROLLUP (company_name)
)
SELECT now.* EXCLUDE (focal_usd),
    100 * (now.total_usd - earlier.total_usd) / nullif(earlier.total_usd, 0) AS yoy_growth_pct,
    100 * if(now.company_name IS NULL, now.focal_usd, now.total_usd) / nullif(market.total_usd, 0) AS market_share_pct
FROM totals AS now
JOIN totals AS market ON market.payment_year = now.payment_year AND market.company_name IS NULL
LEFT JOIN totals AS earlier
    ON earlier.payment_year = now.payment_year - 1 AND earlier.company_name IS NOT DISTINCT FROM now.company_name
