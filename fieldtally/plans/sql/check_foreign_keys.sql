WITH orphans (constraint_name, value, payment_usd) AS (
    SELECT 'FK_pay_company', company_key, payment_usd FROM fact_payments ANTI JOIN dim_company USING (company_key)
    UNION ALL
    SELECT 'FK_pay_surgeon', surgeon_key, payment_usd FROM fact_payments ANTI JOIN dim_surgeon USING (surgeon_key)
    UNION ALL
    SELECT 'FK_pay_geo', geo_key, payment_usd FROM fact_payments ANTI JOIN dim_geography USING (geo_key)
    UNION ALL
    SELECT 'FK_pay_date', date_key, payment_usd FROM fact_payments ANTI JOIN {{create_dimensions}} USING (date_key)
)
SELECT constraint_name, count(value) AS violations, count(DISTINCT value) AS missing_keys,
    coalesce(sum(payment_usd), 0)::DECIMAL(24, 2) AS orphan_usd
FROM (SELECT unnest(['FK_pay_company', 'FK_pay_surgeon', 'FK_pay_geo', 'FK_pay_date']) AS constraint_name)
LEFT JOIN orphans USING (constraint_name)
GROUP BY ALL
