WITH payments AS (
    SELECT company_name, sales_district, (payment_year - 2021) * 12 + payment_month AS step, payment_usd
    FROM {{market_facts}} WHERE payment_year BETWEEN 2021 AND 2023
),
series AS (
    SELECT company_name, sales_district, step, (step - 1) % 12 + 1 AS month, coalesce(sum(payment_usd), 0) AS usd
    FROM (SELECT DISTINCT company_name, sales_district, unnest(range(1, 37)) AS step FROM payments)
    NATURAL LEFT JOIN payments
    GROUP BY ALL
),
centred AS (
    SELECT *, (avg(step) OVER season)::INT AS mean_step, avg(usd) OVER season AS mean_usd
    FROM series WINDOW season AS (PARTITION BY company_name, sales_district, month)
),
fitted AS (
    SELECT *, sum((step - mean_step) * usd) OVER whole / sum((step - mean_step) ** 2) OVER whole AS monthly_slope
    FROM centred WINDOW whole AS (PARTITION BY company_name, sales_district)
)
SELECT company_name, sales_district, make_date(2024, month, 1) AS month_start, monthly_slope,
    greatest(mean_usd + monthly_slope * (step + 12 - mean_step), 0) AS forecast_usd
FROM fitted
WHERE step > 24
