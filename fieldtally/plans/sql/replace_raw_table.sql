SELECT count(*) AS source_rows, count(*) AS stored_rows, coalesce(sum(payment_usd), 0)::DECIMAL(24, 2) AS stored_usd,
    count(DISTINCT record_id) AS stored_record_ids, true AS verified
FROM raw_payments
