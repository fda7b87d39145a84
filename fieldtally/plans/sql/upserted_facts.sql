-- The fact after a delivery is merged into it. Incoming rows show a null key, since its value is free.
WITH surgeons AS (
    SELECT description, min(surgeon_key) AS surgeon_key
    FROM (SELECT surgeon_key, {{description}} AS description FROM {{upsert_dim_surgeon}})
    GROUP BY ALL
),
incoming AS (
    SELECT DISTINCT company_key, surgeon_key, geo_key, date_key, payment_usd, payment_type, payment_year,
        payment_month, payment_quarter, device_name, record_id
    FROM {{screened_payments}} JOIN surgeons USING (description)
    WHERE reason IS NULL AND record_id IS NOT NULL
)
SELECT *, 'stored' AS origin FROM fact_payments ANTI JOIN incoming USING (record_id)
UNION ALL
SELECT NULL, *, 'incoming' FROM incoming
