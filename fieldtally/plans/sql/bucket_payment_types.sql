SELECT nature, {{type_of_nature}} AS payment_type, records
FROM (SELECT nature, count(*) AS records FROM {{disclosures}} GROUP BY ALL)
