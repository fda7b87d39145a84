WITH source AS {{disclosures}}
SELECT record_id, payment_date, payment_year, payment_month, payment_quarter, payment_usd FROM {{cleaned_source}}
