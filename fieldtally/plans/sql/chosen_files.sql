-- The newest revision of each year's extract, with its headers.
SELECT source_year::INT AS source_year, file_name, string_split(header_line, ',') AS headers
FROM range(2021, 2024) AS years(source_year)
JOIN extract_files ON regexp_full_match(file_name, 'general_' || source_year || '(_rev[12])?\.csv')
QUALIFY row_number() OVER (PARTITION BY source_year ORDER BY file_name DESC) = 1
