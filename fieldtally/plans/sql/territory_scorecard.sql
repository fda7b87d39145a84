WITH payments AS (FROM {{market_facts}} WHERE is_focal),
totals (level, territory, payment_year, usd) AS (
    SELECT 'state', state, payment_year, sum(payment_usd)::DECIMAL(24, 2) FROM payments GROUP BY ALL
    UNION ALL
    SELECT 'district', sales_district, payment_year, sum(payment_usd)::DECIMAL(24, 2) FROM payments GROUP BY ALL
),
compared AS (
    SELECT *, usd - whole AS part
    FROM totals
    NATURAL LEFT JOIN (SELECT level, territory, payment_year + 1 AS payment_year, usd AS whole FROM totals)
)
SELECT level, territory, payment_year, usd AS total_usd, whole AS prior_year_usd, {{tenths_of_percent}} AS growth_pct
FROM compared
