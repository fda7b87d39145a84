WITH counts AS (
    SELECT (SELECT count(*) FROM raw_payments) AS whole,
        (SELECT count(*) FROM raw_payments ANTI JOIN fact_payments USING (record_id)) AS part,
        (SELECT count(*) FROM fact_payments) AS fact_rows
)
SELECT whole AS raw_rows, fact_rows, (SELECT count(*) FROM dim_surgeon) AS surgeon_rows,
    (SELECT count(*) FROM dim_company) AS company_rows, (SELECT count(*) FROM dim_geography) AS geography_rows,
    (SELECT count(*) FROM {{create_dimensions}}) AS date_rows, part AS unmatched_raw_rows, unmatched_pct,
    coalesce(unmatched_pct > 10, false) AS alarm,
    fact_rows - (SELECT count(*) FROM {{screened_payments}} WHERE reason IS NULL) AS excess_fact_rows
FROM (SELECT *, {{tenths_of_percent}} AS unmatched_pct FROM counts)
