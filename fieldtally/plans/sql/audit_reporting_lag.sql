WITH source AS {{filter_tracked_payments}},
first_receipts AS (
    FROM {{cleaned_source}}
    WHERE reason IS NULL
    QUALIFY record_id IS NULL
        OR row_number() OVER (PARTITION BY record_id ORDER BY received_at, company_name, payment_date, payment_usd) = 1
)
SELECT company_name, datediff('month', payment_date, make_timestamp(epoch_us(received_at)))::INT AS months_late,
    count(*) AS records, sum(payment_usd)::DECIMAL(24, 2) AS total_usd,
    100 * sum(total_usd) OVER (company ORDER BY months_late) / sum(total_usd) OVER company AS received_pct
FROM first_receipts
GROUP BY 1, 2
WINDOW company AS (PARTITION BY company_name)
