SELECT if(grouping(company) = 0, 'company', 'all') AS scope,
    if(grouping(company) = 0, min(spelling), NULL) AS company_name,
    count(*) AS records, sum(payment_usd)::DECIMAL(24, 2) AS total_usd,
    min(payment_year) AS earliest_year, max(payment_year) AS latest_year,
    count(*) - count(spelling) AS null_company, count(*) - count(payment_usd) AS null_usd,
    count(*) - count(state) AS null_state, count(*) - count(payment_date) AS null_date
FROM (SELECT * RENAME (company_name AS spelling), lower(rtrim(company_name, ' ')) AS company FROM raw_payments)
GROUP BY ROLLUP (company)
