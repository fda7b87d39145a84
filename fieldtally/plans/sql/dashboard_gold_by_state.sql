SELECT upper(rtrim(state, ' ')) AS state, sum(payment_usd)::DECIMAL(24, 2) AS total_usd, count(*) AS payment_records
FROM {{publish_gold_table}}
GROUP BY 1
