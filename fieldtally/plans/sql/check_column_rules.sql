WITH rules (column_name, max_length) AS (
    VALUES ('company_name', NULL), ('state', NULL), ('payment_date', NULL), ('payment_usd', NULL),
        ('company_name', 100), ('surgeon_name', 200), ('npi', 20), ('specialty', 500), ('city', 100), ('state', 2),
        ('hospital_name', 300), ('payment_type', 50), ('device_name', 300), ('record_id', 50)
),
cells AS (
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_payments) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, if(max_length IS NULL, 'not_null', 'max_length') AS rule, max_length,
    count(cells.column_name) FILTER (if(max_length IS NULL, value IS NULL, length(rtrim(value, ' ')) > max_length))
        AS violations
FROM rules LEFT JOIN cells USING (column_name)
GROUP BY ALL
