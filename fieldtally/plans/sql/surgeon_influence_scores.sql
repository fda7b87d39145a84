WITH RECURSIVE links AS (
    SELECT DISTINCT 'npi ' || npi AS surgeon, 'at ' || lower(rtrim(hospital_name, ' ')) AS hospital
    FROM raw_payments
    WHERE regexp_full_match(npi, '[0-9]{10}') AND rtrim(hospital_name, ' ') <> ''
),
edges AS (
    SELECT *, count(*) OVER (PARTITION BY node) AS degree
    FROM (SELECT surgeon AS node, hospital AS neighbour FROM links UNION ALL SELECT hospital, surgeon FROM links)
),
scores (iteration, node, score) AS (
    SELECT DISTINCT 0, node, 1::DOUBLE FROM edges
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN edges USING (node)
    WHERE iteration < 20
    GROUP BY ALL
)
SELECT DISTINCT node[5:] AS npi, degree AS hospitals, score AS influence
FROM scores JOIN edges USING (node)
WHERE iteration = 20 AND node LIKE 'npi %'
