WITH stored AS (SELECT {{description}} AS description FROM dim_surgeon)
SELECT *, false AS is_new FROM dim_surgeon
UNION ALL
SELECT (SELECT coalesce(max(surgeon_key), 0) FROM dim_surgeon) + row_number() OVER (ORDER BY surgeon_key),
    surgeon_name, npi, specialty, city, state, hospital_name, true
FROM {{described_surgeons}} ANTI JOIN stored USING (description)
