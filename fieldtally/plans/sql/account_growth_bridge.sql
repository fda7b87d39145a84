WITH accounts AS (
    SELECT company_name, sales_district, surgeon_key,
        sum(if(payment_year = 2022, payment_usd, 0)) AS earlier, sum(if(payment_year = 2023, payment_usd, 0)) AS later,
        CASE WHEN min(payment_year) = 2023 THEN 'new' WHEN max(payment_year) = 2022 THEN 'lost' ELSE 'kept' END AS fate
    FROM {{market_facts}} WHERE payment_year IN (2022, 2023) GROUP BY ALL
)
SELECT company_name, sales_district, sum(earlier)::DECIMAL(24, 2) AS prior_usd,
    sum(if(fate = 'new', later, 0))::DECIMAL(24, 2) AS new_usd,
    sum(if(fate = 'kept', greatest(later - earlier, 0), 0))::DECIMAL(24, 2) AS growth_usd,
    sum(if(fate = 'lost', earlier, 0))::DECIMAL(24, 2) AS lost_usd,
    sum(if(fate = 'kept', greatest(earlier - later, 0), 0))::DECIMAL(24, 2) AS decline_usd,
    sum(later)::DECIMAL(24, 2) AS current_usd,
    count(*) FILTER (fate = 'new') AS new_accounts, count(*) FILTER (fate = 'lost') AS lost_accounts
FROM accounts
GROUP BY ALL
