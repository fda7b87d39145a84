WITH payments AS (
    FROM fact_payments JOIN dim_surgeon USING (surgeon_key) LEFT JOIN dim_company USING (company_key)
),
selected AS (
    SELECT * REPLACE (
        if(by_company, company_name, NULL) AS company_name, if(by_year, payment_year, NULL) AS payment_year
    )
    FROM payments, (VALUES (true), (false)) AS companies(by_company), (VALUES (true), (false)) AS years(by_year)
    WHERE payments.company_name IS NOT NULL OR NOT by_company
),
items (company_name, payment_year, visual, surgeon_key, label, total_usd) AS (
    SELECT company_name, payment_year, 'surgeon', surgeon_key, surgeon_name, sum(payment_usd)::DECIMAL(24, 2)
    FROM selected GROUP BY ALL
    UNION ALL
    SELECT company_name, payment_year, 'payment_type', NULL, payment_type, sum(payment_usd)::DECIMAL(24, 2)
    FROM selected GROUP BY ALL
)
SELECT *, rank() OVER (page ORDER BY total_usd DESC) AS item_rank,
    100 * total_usd / nullif(sum(total_usd) OVER page, 0) AS share_pct
FROM items
WINDOW page AS (PARTITION BY company_name, payment_year, visual)
