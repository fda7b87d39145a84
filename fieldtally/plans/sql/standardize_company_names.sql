SELECT maker_name, {{company_of_maker}} AS company_name, records
FROM (SELECT maker_name, count(*) AS records FROM {{filter_tracked_payments}} GROUP BY ALL)
