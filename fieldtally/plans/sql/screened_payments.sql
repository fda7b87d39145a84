-- The staged payments with their keys, and the reason if the load drops them.
SELECT staged.*, company_key, geo_key, strftime(payment_date, '%Y%m%d')::INT AS date_key,
    CASE
        WHEN company_key IS NULL THEN 'company'
        WHEN geo_key IS NULL THEN 'state'
        WHEN coalesce(description[1], '') = '' THEN 'surgeon'
        WHEN (year(payment_date) BETWEEN 2018 AND 2025) IS NOT TRUE THEN 'date'
        WHEN (payment_usd > 0) IS NOT TRUE THEN 'amount'
    END AS reason
FROM (SELECT *, {{description}} AS description FROM raw_payments) AS staged
LEFT JOIN dim_company ON lower(rtrim(staged.company_name, ' ')) = lower(rtrim(dim_company.company_name, ' '))
LEFT JOIN dim_geography ON description[5] = lower(rtrim(dim_geography.state, ' '))
