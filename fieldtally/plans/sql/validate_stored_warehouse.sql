WITH screened AS (FROM {{screened_payments}}),
delivered AS (
    SELECT DISTINCT company_key, description, geo_key, date_key, payment_usd, payment_type, payment_year,
        payment_month, payment_quarter, device_name, record_id
    FROM screened WHERE reason IS NULL AND record_id IS NOT NULL
),
expected AS (SELECT * EXCLUDE (description) FROM delivered),
facts AS (SELECT * EXCLUDE (payment_key, surgeon_key, origin) FROM {{upserted_facts}}),
stored AS (FROM facts SEMI JOIN expected USING (record_id)),
counts AS (
    SELECT count(*) AS delivered_rows, count(reason) AS unloadable_rows,
        count(*) FILTER (reason IS NULL AND record_id IS NULL) AS rows_without_id,
        (SELECT count(*) FROM expected) AS expected_fact_rows,
        (SELECT count(*) FROM (FROM expected EXCEPT ALL FROM stored)) AS missing_fact_rows,
        (SELECT count(*) FROM (FROM stored EXCEPT ALL FROM expected)) AS excess_fact_rows,
        (SELECT count(*) FROM facts ANTI JOIN expected USING (record_id)) AS other_fact_rows
    FROM screened
)
SELECT *, missing_fact_rows + excess_fact_rows > 0 AS alarm FROM counts
