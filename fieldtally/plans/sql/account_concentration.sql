SELECT surgeon_key, surgeon_name, (rank() OVER largest_first)::INT AS account_rank, total_usd,
    100 * total_usd / nullif(sum(total_usd) OVER (), 0) AS share_pct,
    100 * sum(total_usd) OVER largest_first / nullif(sum(total_usd) OVER (), 0) AS cumulative_share_pct
FROM (
    SELECT surgeon_key, surgeon_name, sum(payment_usd)::DECIMAL(24, 2) AS total_usd
    FROM fact_payments JOIN dim_company USING (company_key) JOIN dim_surgeon USING (surgeon_key)
    WHERE is_focal AND payment_year = 2023
    GROUP BY ALL
)
WINDOW largest_first AS (ORDER BY total_usd DESC)
QUALIFY account_rank <= 25
