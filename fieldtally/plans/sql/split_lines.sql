-- The lines of the chosen files, read as Latin-1 and split into fields, with what is wrong with them.
WITH decoded AS (
    SELECT *,
        [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(line_bytes), '..')] AS characters,
        coalesce(array_to_string(characters, ''), '') AS line
    FROM extract_lines JOIN {{chosen_files}} USING (file_name)
),
split AS (
    SELECT *, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1)
    ] AS texts
    FROM decoded
)
SELECT line_id, file_name, source_year, headers,
    [if(text IN ('', 'NA', 'N/A', 'NULL', 'None'), NULL, text) FOR text IN texts] AS fields,
    CASE
        WHEN line = '' THEN 'empty'
        WHEN len(string_split(line, '"')) % 2 = 0 THEN 'open_quote'
        WHEN len(texts) > len(headers) THEN 'too_many_fields'
        WHEN len(texts) < len(headers) THEN 'too_few_fields'
    END AS problem
FROM split
