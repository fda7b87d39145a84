WITH RECURSIVE described AS (SELECT surgeon_key, npi, {{description}} AS d FROM dim_surgeon),
links AS (
    SELECT surgeon_key, [npi] AS link FROM described WHERE regexp_full_match(npi, '[0-9]{10}')
    UNION ALL
    SELECT surgeon_key, [d[1], d[4], d[5]] FROM described WHERE d[1] <> '' AND d[4] <> '' AND d[5] <> ''
),
spokes AS (SELECT surgeon_key AS a, min(surgeon_key) OVER (PARTITION BY link) AS b FROM links),
edges AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached (surgeon_key, origin) AS (
    SELECT surgeon_key, surgeon_key FROM dim_surgeon WHERE surgeon_key NOT IN (SELECT a FROM edges WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN edges ON surgeon_key = a WHERE b > origin
)
SELECT surgeon_key, min(origin) AS person_key, count(*) OVER (PARTITION BY min(origin)) AS person_rows
FROM reached
GROUP BY surgeon_key
