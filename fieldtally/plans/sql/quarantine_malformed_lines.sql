SELECT line_id, file_name, problem, len(headers)::INT AS expected_fields,
    if(problem LIKE 'too%', len(fields), NULL)::INT AS found_fields, problem <> 'too_few_fields' AS skipped
FROM {{split_lines}}
WHERE problem IS NOT NULL
