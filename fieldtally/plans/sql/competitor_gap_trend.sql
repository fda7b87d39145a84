WITH grid AS (
    SELECT *, unnest(generate_series(DATE '2021-01-01', DATE '2023-12-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM dim_company
),
paid AS (
    SELECT *, make_date(payment_year, payment_month, 1) AS paid_month
    FROM fact_payments SEMI JOIN dim_company USING (company_key)
    WHERE payment_year BETWEEN 2021 AND 2023 AND payment_usd > 0
),
aged AS (
    SELECT *, datediff('month', paid_month, month_start) AS age,
        if(month_start <= (SELECT max(paid_month) FROM paid),
            1 + datediff('month', (SELECT min(paid_month) FROM paid), month_start), 0) AS known_months
    FROM grid LEFT JOIN paid USING (company_key)
),
totals AS (
    SELECT company_name, is_focal, month_start,
        if(known_months >= 12, sum(if(age BETWEEN 0 AND 11, payment_usd, 0)), NULL)::DECIMAL(24, 2) AS recent,
        if(known_months >= 24, sum(if(age BETWEEN 12 AND 23, payment_usd, 0)), NULL) AS earlier
    FROM aged GROUP BY company_name, is_focal, month_start, known_months
)
SELECT rival.company_name AS competitor, month_start, focal.recent AS focal_12m_usd, rival.recent AS competitor_12m_usd,
    (focal.recent - rival.recent)::DECIMAL(24, 2) AS lead_usd,
    (lead_usd - focal.earlier + rival.earlier)::DECIMAL(24, 2) AS lead_change_usd
FROM totals AS rival JOIN totals AS focal USING (month_start)
WHERE focal.is_focal AND NOT rival.is_focal
