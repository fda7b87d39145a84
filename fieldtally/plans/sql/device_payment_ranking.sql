SELECT company_name, payment_year, lower(rtrim(device_name, ' ')) AS device,
    sum(payment_usd)::DECIMAL(24, 2) AS total_usd, count(DISTINCT surgeon_key) AS surgeons,
    rank() OVER (peers ORDER BY total_usd DESC) AS device_rank,
    100 * total_usd / nullif(sum(total_usd) OVER peers, 0) AS share_pct
FROM fact_payments JOIN dim_company USING (company_key)
WHERE device <> ''
GROUP BY 1, 2, 3
WINDOW peers AS (PARTITION BY company_name, payment_year)
