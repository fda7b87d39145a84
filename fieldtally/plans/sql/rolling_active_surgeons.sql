WITH grid AS (
    SELECT company_key, company_name,
        unnest(generate_series(DATE '2021-01-01', DATE '2023-12-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM dim_company
),
paid AS (SELECT company_key, surgeon_key, make_date(payment_year, payment_month, 1) AS paid_month FROM fact_payments)
SELECT company_name, month_start, count(DISTINCT surgeon_key) FILTER (paid_month = month_start) AS active_surgeons,
    count(DISTINCT surgeon_key) FILTER (datediff('month', paid_month, month_start) BETWEEN 0 AND 11)
        AS active_surgeons_12m
FROM grid LEFT JOIN paid USING (company_key)
GROUP BY ALL
