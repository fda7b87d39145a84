-- The fact of a load by name and state, without the payment keys, whose values are free.
SELECT company_key, surgeon_key, geo_key, date_key, payment_usd, payment_type, payment_year, payment_month,
    payment_quarter, device_name, record_id
FROM {{screened_payments}} AS payment
JOIN {{described_surgeons}} AS surgeon
    ON payment.description[1] = surgeon.description[1] AND payment.description[5] = surgeon.description[5]
WHERE reason IS NULL
