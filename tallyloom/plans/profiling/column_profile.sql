WITH counted AS (
    SELECT source_name, column_name, present(cell) AS value, count(*) AS n
    FROM raw_cells
    GROUP BY ALL
)
SELECT source_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_missing,
       count(value) AS n_distinct,
       coalesce(sum(n) FILTER (value != trimmed(value)), 0)::BIGINT AS n_padded,
       min(length(value))::INT AS min_length,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM source_columns
LEFT JOIN counted USING (source_name, column_name)
GROUP BY source_name, column_name
