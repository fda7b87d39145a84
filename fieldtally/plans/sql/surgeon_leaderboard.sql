WITH payments AS (
    SELECT company_name, payment_usd, payment_type, month, year,
        [surgeon_name, specialty, dim_surgeon.state, city, hospital_name, region, sales_district] AS spelling
    FROM {{dated_facts}}
    JOIN dim_company USING (company_key) JOIN dim_geography USING (geo_key) JOIN dim_surgeon USING (surgeon_key)
    WHERE is_focal AND payment_year = 2023
),
accounts AS (
    SELECT company_name, min(spelling) AS shown, sum(payment_usd) AS usd, max(payment_usd) AS largest,
        count(*) AS payment_count, count(DISTINCT payment_type) AS payment_type_count,
        max(year * 12 + month) - min(year * 12 + month) AS relationship_months,
        rank() OVER (ORDER BY usd DESC)::INT AS national_rank,
        rank() OVER (ORDER BY usd) - 1 AS part, count(*) OVER () - 1 AS whole
    FROM (SELECT *, [lower(rtrim(text, ' ')) FOR text IN spelling] AS account FROM payments)
    GROUP BY company_name, account
)
SELECT national_rank, shown[1] AS surgeon_name, shown[2] AS specialty, shown[3] AS state, shown[4] AS city,
    shown[5] AS hospital_name, shown[7] AS sales_district, company_name,
    format('${:,}', round(usd)::BIGINT) AS total_paid_fmt, payment_count, payment_type_count,
    format('${:,}', round(largest)::BIGINT) AS largest_payment_fmt, relationship_months,
    coalesce({{tenths_of_percent}}, 0) AS pct_rank
FROM accounts
WHERE national_rank <= 25
