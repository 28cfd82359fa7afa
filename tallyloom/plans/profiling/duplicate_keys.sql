SELECT source_name, key_value, n_rows, n_versions,
       coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (n_values > 1), '')
           AS differing_columns
FROM (
    SELECT source_name, key_value, column_name,
           count(*) AS n_rows,
           count(DISTINCT version) AS n_versions,
           count(DISTINCT [cell]) AS n_values
    FROM cleaned_cells
    WHERE source_name IN ('orders', 'customers', 'products') AND key_value IS NOT NULL
    GROUP BY ALL
)
WHERE n_rows > 1
GROUP BY source_name, key_value, n_rows, n_versions
