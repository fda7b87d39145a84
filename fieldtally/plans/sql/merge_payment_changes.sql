SELECT * FROM raw_payments ANTI JOIN payment_changes USING (record_id)
UNION ALL
SELECT * EXCLUDE (change_id, published_at, change_type)
FROM payment_changes
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY published_at DESC, change_id DESC) = 1
    AND change_type <> 'DELETED'
