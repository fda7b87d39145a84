WITH source AS {{disclosures}}
SELECT record_id, surgeon_name, npi, specialty, city, state, hospital_name, device_name FROM {{cleaned_source}}
