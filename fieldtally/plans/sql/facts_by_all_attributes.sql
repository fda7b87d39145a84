-- The fact of a load with one row per payment, without the payment keys, whose values are free.
SELECT company_key, surgeon_key, geo_key, date_key, payment_usd, payment_type, payment_year, payment_month,
    payment_quarter, device_name, record_id
FROM {{screened_payments}} JOIN {{described_surgeons}} USING (description)
WHERE reason IS NULL
