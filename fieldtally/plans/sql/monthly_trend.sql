WITH months AS (
    SELECT year, month, month_name, month_short, quarter_name, date_trunc('month', full_date)::DATE AS month_start,
        company_name, is_focal, sum(payment_usd)::DECIMAL(24, 2) AS monthly_total,
        count(DISTINCT surgeon_key) AS surgeons
    FROM {{dated_facts}} JOIN dim_company USING (company_key)
    WHERE year BETWEEN 2021 AND 2023
    GROUP BY ALL
),
histories AS (
    SELECT *, list_reverse(list(monthly_total) OVER (PARTITION BY company_name ORDER BY month_start)) AS back
    FROM months
)
SELECT * EXCLUDE (surgeons, back), list_avg(back[:12]) AS rolling_12mo_avg, surgeons AS active_surgeons,
    (SELECT {{tenths_of_percent}} FROM (SELECT back[1] - back[2] AS part, back[2] AS whole)) AS mom_growth_pct,
    (SELECT {{tenths_of_percent}} FROM (SELECT back[1] - back[13] AS part, back[13] AS whole)) AS yoy_growth_pct
FROM histories
