WITH kept AS (FROM {{scanned_lines}} WHERE tracked),
shares AS (
    SELECT header,
        (SELECT avg(if(fields[list_position(headers, header)] IS NULL, 100, 0)) FROM kept) AS null_pct
    FROM (SELECT DISTINCT unnest(headers) AS header FROM {{chosen_files}})
)
SELECT header AS "column", null_pct, row_number() OVER (ORDER BY null_pct DESC, header) <= 15 AS in_top_15
FROM shares
