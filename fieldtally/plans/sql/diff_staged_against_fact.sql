SELECT record_id, payment_usd, if(stored_usd IS NULL, 'unloaded', 'changed') AS status, stored_usd
FROM raw_payments
ANTI JOIN fact_payments USING (record_id, payment_usd)
LEFT JOIN (SELECT record_id, max(payment_usd) AS stored_usd FROM fact_payments GROUP BY ALL) USING (record_id)
