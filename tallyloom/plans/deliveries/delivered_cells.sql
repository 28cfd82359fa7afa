SELECT source_name, file_name, line_no,
       unnest(map_keys(cell)) AS column_name,
       unnest(map_values(cell)) AS value
FROM delivered_records
WHERE well_formed
