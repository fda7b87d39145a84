SELECT lower(rtrim(company_name, ' ')) AS company_name, payment_year,
    count(*) FILTER (NOT merged) AS records_before, count(*) FILTER (merged) AS records_after,
    coalesce(sum(payment_usd) FILTER (NOT merged), 0)::DECIMAL(24, 2) AS usd_before,
    coalesce(sum(payment_usd) FILTER (merged), 0)::DECIMAL(24, 2) AS usd_after,
    (usd_after - usd_before)::DECIMAL(24, 2) AS change_usd
FROM (SELECT *, false AS merged FROM raw_payments UNION ALL SELECT *, true FROM {{merge_payment_changes}})
GROUP BY 1, 2
