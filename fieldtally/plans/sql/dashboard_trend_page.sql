WITH grid AS (
    SELECT company_key, company_name,
        unnest(generate_series(DATE '2021-01-01', DATE '2023-12-01', INTERVAL 1 MONTH))::DATE AS period_start
    FROM dim_company
),
paid AS (SELECT company_key, make_date(payment_year, payment_month, 1) AS period_start, payment_usd FROM fact_payments)
SELECT 'monthly' AS series, company_name AS label, period_start,
    coalesce(sum(payment_usd), 0)::DECIMAL(24, 2) AS total_usd,
    NULL::DOUBLE AS attainment_pct, NULL::BOOL AS meets_quota
FROM grid LEFT JOIN paid USING (company_key, period_start)
GROUP BY ALL
UNION ALL
SELECT 'attainment', sales_district, make_date(payment_year, 1, 1), actual_usd, attainment_pct, actual_usd >= quota_usd
FROM {{quota_attainment}}
