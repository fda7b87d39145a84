WITH source AS {{filter_tracked_payments}},
assessed AS {{cleaned_source}},
counts (dimension, category, whole, part) AS (
    SELECT 'company_name', company_name, count(*), count(reason) FROM assessed GROUP BY ALL
    UNION ALL SELECT 'payment_type', payment_type, count(*), count(reason) FROM assessed GROUP BY ALL
    UNION ALL SELECT 'all', 'all', count(*), count(reason) FROM assessed
)
SELECT dimension, category, whole AS records, whole - part AS clean_records, part AS rejected_records,
    {{tenths_of_percent}} AS rejected_pct
FROM counts
