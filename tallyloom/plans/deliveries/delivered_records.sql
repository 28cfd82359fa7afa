-- Every record with its file's header, and a map from the header's names to its values.
SELECT source_name, file_name, line_no, line_text, accepted, header, fields,
       coalesce(len(fields) = len(header), false) AS well_formed,
       map_from_entries([(n, fields[list_position(header, n)]) FOR n IN list_distinct(header)])
           AS cell
FROM parsed_lines
JOIN file_headers USING (source_name, file_name)
JOIN validate_export_headers USING (source_name, file_name)
WHERE line_no > 1 AND line_text != ''
