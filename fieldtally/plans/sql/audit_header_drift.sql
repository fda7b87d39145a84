SELECT source_year, column_name, source_header, count(line_id) AS rows_read, count(fields[place]) AS filled_rows
FROM {{column_sources}}
LEFT JOIN (FROM {{split_lines}} WHERE problem IS NULL OR problem = 'too_few_fields') USING (source_year)
GROUP BY ALL
