SELECT person_key, surgeon_name, rank() OVER (ORDER BY sum(payment_usd) DESC)::INT AS national_rank,
    sum(payment_usd)::DECIMAL(24, 2) AS total_usd, count(*) AS payment_count,
    count(DISTINCT payments.surgeon_key) AS surgeon_keys
FROM {{repair_fact_grain}} AS payments
JOIN dim_company USING (company_key)
JOIN {{resolve_surgeon_identities}} USING (surgeon_key)
JOIN dim_surgeon ON dim_surgeon.surgeon_key = person_key
WHERE is_focal AND payment_year = 2023
GROUP BY person_key, surgeon_name
QUALIFY national_rank <= 25
