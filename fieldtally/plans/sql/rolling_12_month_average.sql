SELECT surgeon_key, make_date(payment_year, payment_month, 1) AS month_start,
    sum(payment_usd)::DECIMAL(24, 2) AS monthly_total,
    (count(*) OVER span)::INT AS active_months, avg(monthly_total) OVER span AS rolling_12mo_avg
FROM fact_payments
GROUP BY surgeon_key, month_start
WINDOW span AS (PARTITION BY surgeon_key ORDER BY month_start RANGE INTERVAL 11 MONTHS PRECEDING)
