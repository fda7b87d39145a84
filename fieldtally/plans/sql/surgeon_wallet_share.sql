WITH paid AS (
    SELECT surgeon_key, payment_year, company_name, is_focal, sum(payment_usd) AS usd
    FROM fact_payments JOIN dim_company USING (company_key) GROUP BY ALL
),
wallets AS (
    SELECT surgeon_key, payment_year, sum(usd)::DECIMAL(24, 2) AS total_usd, count(*)::INT AS companies,
        sum(if(is_focal, usd, 0))::DECIMAL(24, 2) AS focal_usd,
        100 * focal_usd / nullif(total_usd, 0) AS focal_share_pct,
        first(company_name ORDER BY usd DESC, company_name) AS lead_company
    FROM paid GROUP BY surgeon_key, payment_year
)
SELECT now.*, earlier.lead_company AS prior_lead_company
FROM wallets AS now
LEFT JOIN wallets AS earlier ON earlier.surgeon_key = now.surgeon_key AND earlier.payment_year = now.payment_year - 1
