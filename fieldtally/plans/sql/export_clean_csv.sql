SELECT * REPLACE (
    coalesce(company_name, '') AS company_name, coalesce(surgeon_name, '') AS surgeon_name, coalesce(npi, '') AS npi,
    coalesce(specialty, '') AS specialty, coalesce(city, '') AS city, coalesce(state, '') AS state,
    coalesce(hospital_name, '') AS hospital_name, coalesce(payment_type, '') AS payment_type,
    coalesce(device_name, '') AS device_name, nullif(record_id, '') AS record_id
)
FROM raw_payments
