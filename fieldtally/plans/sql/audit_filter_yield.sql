WITH files AS {{chosen_files}},
scanned AS {{scanned_lines}},
counts (source_year, file_name, column_count, whole, part) AS (
    SELECT source_year, file_name, len(files.headers), count(fields), count(*) FILTER (tracked)
    FROM files LEFT JOIN scanned USING (source_year)
    GROUP BY ALL
    UNION ALL
    SELECT NULL, NULL, (SELECT list_unique(flatten(list(headers))) FROM files), count(*), count(*) FILTER (tracked)
    FROM scanned
)
SELECT source_year, file_name, whole AS rows_read, part AS rows_kept, {{tenths_of_percent}} AS kept_pct,
    column_count::INT AS column_count
FROM counts
