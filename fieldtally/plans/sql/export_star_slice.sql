SELECT payment_key, record_id, company_name, company_tier, surgeon_name, npi, specialty, city, hospital_name,
    dim_geography.state, region, sales_district, full_date, quarter_name, payment_usd, payment_type, device_name
FROM {{dated_facts}}
JOIN dim_company USING (company_key) JOIN dim_geography USING (geo_key) JOIN dim_surgeon USING (surgeon_key)
WHERE is_focal AND payment_year BETWEEN 2021 AND 2023 AND payment_usd > 0
