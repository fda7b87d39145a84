WITH published (table_name, stored_rows, control) AS (
    SELECT 'territory_scorecard', count(*), sum(total_usd) FROM {{territory_scorecard}}
    UNION ALL SELECT 'surgeon_leaderboard', count(*), sum(payment_count)::BIGINT FROM {{surgeon_leaderboard}}
    UNION ALL SELECT 'monthly_trend', count(*), sum(monthly_total) FROM {{monthly_trend}}
    UNION ALL SELECT 'payment_mix', count(*), sum(total_usd) FROM {{payment_mix}}
    UNION ALL SELECT 'quota_attainment', count(*), sum(actual_usd) FROM {{quota_attainment}}
    UNION ALL SELECT 'dashboard_executive_scorecard', count(*), sum(total_usd) FROM {{dashboard_executive_scorecard}}
    UNION ALL SELECT 'dashboard_territory_map', count(*), sum(total_usd) FROM {{dashboard_territory_map}}
    UNION ALL SELECT 'dashboard_surgeon_page', count(*), sum(total_usd) FROM {{dashboard_surgeon_page}}
    UNION ALL SELECT 'dashboard_trend_page', count(*), sum(total_usd) FROM {{dashboard_trend_page}}
)
SELECT table_name, stored_rows, coalesce(control, 0)::DECIMAL(34, 2) AS control_total FROM published
