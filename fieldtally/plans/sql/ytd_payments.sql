WITH payments AS {{market_facts}},
grid AS (SELECT DISTINCT company_name, state, payment_year AS year, unnest(range(1, 13))::INT AS month FROM payments),
totals AS (
    SELECT company_name, state, year, month,
        sum(if(payment_year = year AND payment_month = month, payment_usd, 0))::DECIMAL(24, 2) AS month_usd,
        sum(if(payment_year = year AND payment_month <= month, payment_usd, 0))::DECIMAL(24, 2) AS ytd_usd,
        sum(if(payment_year = year - 1 AND payment_month <= month, payment_usd, 0))::DECIMAL(24, 2) AS prior_ytd_usd
    FROM grid JOIN payments USING (company_name, state)
    GROUP BY ALL
)
SELECT * RENAME (year AS payment_year, month AS payment_month) FROM totals
