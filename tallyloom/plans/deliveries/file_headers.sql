SELECT source_name, file_name,
       coalesce(any_value(fields) FILTER (line_no = 1), []) AS header,
       count(*) FILTER (line_no > 1 AND line_text != '') AS n_records
FROM parsed_lines
GROUP BY source_name, file_name
