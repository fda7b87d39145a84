WITH grid AS (
    SELECT DISTINCT sales_district,
        unnest(generate_series(DATE '2021-01-01', DATE '2023-10-01', INTERVAL 3 MONTHS))::DATE AS period_start
    FROM dim_geography
),
aged AS (
    SELECT *, make_date(payment_year, payment_month, 1) AS paid_month,
        datediff('quarter', paid_month, period_start) AS age
    FROM grid LEFT JOIN {{market_facts}} USING (sales_district)
)
SELECT sales_district, period_start, sum(if(age = 0, payment_usd, 0))::DECIMAL(24, 2) AS total_usd,
    count(*) FILTER (age = 0) AS payment_records, count(DISTINCT surgeon_key) FILTER (age = 0) AS unique_surgeons,
    sum(if(age >= 0 AND payment_year = year(period_start), payment_usd, 0))::DECIMAL(24, 2) AS ytd_usd,
    (sum(payment_usd) FILTER (age = 4))::DECIMAL(24, 2) AS prior_year_usd,
    (total_usd - prior_year_usd)::DECIMAL(24, 2) AS yoy_growth_usd,
    100 * yoy_growth_usd / nullif(prior_year_usd, 0) AS yoy_growth_pct,
    sum(payment_usd) FILTER (age BETWEEN 0 AND 3) / count(DISTINCT paid_month) FILTER (age BETWEEN 0 AND 3)
        AS rolling_12mo_avg,
    (1.08 * nullif(prior_year_usd, 0))::DECIMAL(28, 4) AS quota_usd, 100 * total_usd / quota_usd AS attainment_pct,
    (total_usd - quota_usd)::DECIMAL(28, 4) AS gap_usd,
    100 * sum(if(age = 0 AND is_focal, payment_usd, 0)) / nullif(total_usd, 0) AS focal_share_pct,
    rank() OVER (PARTITION BY period_start ORDER BY total_usd DESC)::INT AS territory_rank
FROM aged
GROUP BY sales_district, period_start
