-- The fact with one row per payment after the correction notices, without the payment keys, whose values are free.
WITH dim_surgeon AS MATERIALIZED {{build_dim_surgeon}},
corrected AS MATERIALIZED {{merge_payment_changes}}
FROM (
    WITH raw_payments AS (FROM corrected),
    surgeons AS (SELECT surgeon_key, {{description}} AS description FROM {{upsert_dim_surgeon}})
    SELECT company_key, surgeon_key, geo_key, date_key, payment_usd, payment_type, payment_year, payment_month,
        payment_quarter, device_name, record_id
    FROM {{screened_payments}} JOIN surgeons USING (description)
    WHERE reason IS NULL
)
