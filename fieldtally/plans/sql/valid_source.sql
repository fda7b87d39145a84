-- The valid rows of the enclosing "source", in the columns of the staging table.
SELECT company_name, surgeon_name, npi, specialty, city, state, hospital_name, payment_date, payment_year,
    payment_month, payment_quarter, payment_usd, payment_type, device_name, record_id
FROM {{cleaned_source}}
WHERE reason IS NULL
