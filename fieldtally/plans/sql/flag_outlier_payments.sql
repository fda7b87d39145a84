SELECT payment_key, payment_year, payment_type, payment_usd,
    quantile_disc(payment_usd, 0.5) OVER (PARTITION BY payment_year, payment_type) AS median_usd
FROM fact_payments
QUALIFY median_usd > 0 AND payment_usd > 20 * median_usd
