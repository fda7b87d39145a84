WITH totals AS (
    SELECT sales_district, month,
        sum(if(payment_year = 2023 AND payment_month <= month, payment_usd, 0))::DECIMAL(24, 2) AS ytd_usd,
        1.08 * nullif(sum(if(payment_year = 2022 AND payment_month <= month, payment_usd, 0)), 0) AS due,
        1.08 * nullif(sum(if(payment_year = 2022, payment_usd, 0)), 0) AS quota
    FROM (SELECT DISTINCT sales_district, unnest(range(1, 13))::INT AS month FROM dim_geography)
    LEFT JOIN (FROM {{market_facts}} WHERE is_focal) USING (sales_district)
    GROUP BY ALL
)
SELECT sales_district, month AS payment_month, ytd_usd, due::DECIMAL(28, 4) AS ytd_quota_usd,
    100 * ytd_usd / due AS pace_pct,
    CASE WHEN month < 12 AND quota > 0 THEN greatest(quota - ytd_usd, 0) / (12 - month) END AS needed_per_month_usd
FROM totals
