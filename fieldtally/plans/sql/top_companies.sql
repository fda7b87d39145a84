SELECT row_number() OVER (ORDER BY total_usd DESC, company_name)::INT AS "position", company_name, total_usd
FROM (
    SELECT company_name, coalesce(sum(payment_usd), 0)::DECIMAL(24, 2) AS total_usd
    FROM raw_payments WHERE company_name IS NOT NULL GROUP BY ALL
)
QUALIFY "position" <= 5
