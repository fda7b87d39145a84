WITH shares AS (
    SELECT company_name, payment_year,
        sum(if(paid.company_key = company.company_key, payment_usd, 0))::DECIMAL(24, 2) AS total_usd,
        100 * total_usd / nullif(sum(payment_usd), 0) AS share_pct
    FROM dim_company AS company, (FROM fact_payments SEMI JOIN dim_company USING (company_key)) AS paid
    GROUP BY company_name, payment_year
)
SELECT now.*, now.share_pct - earlier.share_pct AS share_change_points
FROM shares AS now
LEFT JOIN shares AS earlier ON earlier.company_name = now.company_name AND earlier.payment_year = now.payment_year - 1
