WITH records AS (
    SELECT record_id, lower(rtrim(company_name, ' ')) AS company_name, lower(rtrim(surgeon_name, ' ')) AS surgeon_name,
        lower(rtrim(state, ' ')) AS state, payment_usd, min(payment_date) AS payment_date
    FROM raw_payments
    GROUP BY 1, 2, 3, 4, 5
)
SELECT *, lag(record_id) OVER alike AS previous_record_id
FROM records
WHERE COLUMNS(*) IS NOT NULL AND payment_usd > 0 AND surgeon_name <> ''
WINDOW alike AS (PARTITION BY company_name, surgeon_name, state, payment_usd ORDER BY payment_date, record_id)
QUALIFY payment_date - lag(payment_date) OVER alike <= 1
