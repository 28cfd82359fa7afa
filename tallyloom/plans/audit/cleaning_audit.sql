WITH raw AS (
    SELECT source_name, column_name, count(*) AS n, count(*) - count(present(cell)) AS n_null
    FROM raw_cells
    GROUP BY ALL
),
cleaned AS (
    SELECT source_name, column_name, count(*) AS n, count(*) - count(cell) AS n_null
    FROM cleaned_cells
    GROUP BY ALL
),
filled AS (
    SELECT source_name, column_name, count(*) AS n
    FROM cell_change_log
    WHERE change_kind = 'filled'
    GROUP BY ALL
)
SELECT source_name, column_name,
       coalesce(raw.n, 0) AS rows_before,
       coalesce(raw.n_null, 0) AS nulls_before,
       coalesce(cleaned.n, 0) AS rows_after,
       coalesce(cleaned.n_null, 0) AS nulls_after,
       coalesce(filled.n, 0) AS nulls_filled,
       100 * nulls_filled / nullif(nulls_filled + nulls_after, 0) AS pct_filled
FROM source_columns
LEFT JOIN raw USING (source_name, column_name)
LEFT JOIN cleaned USING (source_name, column_name)
LEFT JOIN filled USING (source_name, column_name)
