SELECT * FROM fact_payments
QUALIFY record_id IS NULL OR row_number() OVER (PARTITION BY record_id ORDER BY payment_usd DESC, payment_key) = 1
