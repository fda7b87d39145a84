-- The fact rows with a known company and state, with their attributes.
SELECT * FROM fact_payments JOIN dim_company USING (company_key) JOIN dim_geography USING (geo_key)
