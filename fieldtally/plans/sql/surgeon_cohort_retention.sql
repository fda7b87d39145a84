WITH payments AS (
    SELECT company_name, surgeon_key, payment_usd, min(payment_year || '-Q' || payment_quarter) OVER account AS cohort,
        payment_year * 4 + payment_quarter - min(payment_year * 4 + payment_quarter) OVER account AS quarters_since
    FROM fact_payments JOIN dim_company USING (company_key)
    WINDOW account AS (PARTITION BY company_name, surgeon_key)
),
cohorts AS (SELECT company_name, cohort, count(DISTINCT surgeon_key) AS cohort_size FROM payments GROUP BY ALL)
SELECT company_name, cohort, quarters_since, cohort_size, count(DISTINCT surgeon_key) AS active_surgeons,
    sum(payment_usd)::DECIMAL(24, 2) AS total_usd, 100 * active_surgeons / cohort_size AS retention_pct
FROM payments JOIN cohorts USING (company_name, cohort)
GROUP BY company_name, cohort, quarters_since, cohort_size
