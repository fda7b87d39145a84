WITH entries AS (
    SELECT company_key, payment_usd, if(reason IS NULL, 'loadable', 'dropped') AS kind FROM {{screened_payments}}
    UNION ALL
    SELECT company_key, payment_usd, 'fact' FROM {{facts_by_name_and_state}}
),
totals AS (
    SELECT company_name,
        count(*) FILTER (kind <> 'fact') AS raw_rows,
        coalesce(sum(payment_usd) FILTER (kind <> 'fact'), 0)::DECIMAL(24, 2) AS raw_usd,
        count(*) FILTER (kind = 'dropped') AS dropped_rows,
        coalesce(sum(payment_usd) FILTER (kind = 'dropped'), 0)::DECIMAL(24, 2) AS dropped_usd,
        count(*) FILTER (kind = 'fact') AS fact_rows,
        coalesce(sum(payment_usd) FILTER (kind = 'fact'), 0)::DECIMAL(24, 2) AS fact_usd
    FROM (SELECT company_key, company_name FROM dim_company UNION ALL SELECT NULL, NULL) AS company
    LEFT JOIN entries ON company.company_key IS NOT DISTINCT FROM entries.company_key
    GROUP BY ALL
)
SELECT * EXCLUDE (fact_rows, fact_usd), fact_rows - raw_rows + dropped_rows AS excess_rows,
    (fact_usd - raw_usd + dropped_usd)::DECIMAL(24, 2) AS excess_usd, fact_rows, fact_usd
FROM totals
