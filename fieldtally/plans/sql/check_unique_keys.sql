WITH keys (table_name, key_name) AS (
    VALUES ('dim_company', 'company_key'), ('dim_company', 'company_name'), ('dim_geography', 'geo_key'),
        ('dim_geography', 'state'), ('dim_surgeon', 'surgeon_key'), ('dim_surgeon', 'surgeon_name,state'),
        ('fact_payments', 'payment_key'), ('fact_payments', 'record_id')
),
uses (key_name, value, second_value) AS (
    SELECT 'company_key', company_key::TEXT, '' FROM dim_company
    UNION ALL SELECT 'company_name', lower(rtrim(company_name, ' ')), '' FROM dim_company
    UNION ALL SELECT 'geo_key', geo_key::TEXT, '' FROM dim_geography
    UNION ALL SELECT 'state', lower(rtrim(state, ' ')), '' FROM dim_geography
    UNION ALL SELECT 'surgeon_key', surgeon_key::TEXT, '' FROM dim_surgeon
    UNION ALL SELECT 'surgeon_name,state', lower(rtrim(surgeon_name, ' ')), lower(rtrim(state, ' ')) FROM dim_surgeon
    UNION ALL SELECT 'payment_key', payment_key::TEXT, '' FROM fact_payments
    UNION ALL SELECT 'record_id', record_id, '' FROM fact_payments
)
SELECT table_name, key_name, coalesce(sum(copies), 0)::BIGINT AS total_rows,
    coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    count(value) FILTER (copies > 1) AS repeated_values,
    total_rows - null_rows - count(value) AS excess_rows,
    null_rows = 0 AND repeated_values = 0 AS passed
FROM keys LEFT JOIN (SELECT *, count(*) AS copies FROM uses GROUP BY ALL) USING (key_name)
GROUP BY table_name, key_name
