WITH totals AS (
    SELECT count(*) AS clean_rows, count(DISTINCT company_name) AS companies,
        count(DISTINCT surgeon_name) AS unique_surgeons, count(DISTINCT state) AS states,
        min(payment_date) AS first_date, max(payment_date) AS last_date, coalesce(sum(payment_usd), 0) AS usd
    FROM raw_payments
)
SELECT * EXCLUDE (usd), if(abs(usd) % 2 = 0.5, trunc(usd), round(usd))::BIGINT AS total_usd FROM totals
