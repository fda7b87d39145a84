SELECT record_id, company_name, surgeon_name, state, payment_date, payment_usd, reason
FROM {{screened_payments}}
WHERE reason IS NOT NULL
