WITH held AS (
    SELECT source_name, column_name, value,
           count(*) OVER own AS n_values, sum(count(*)) OVER own AS n_cells
    FROM (SELECT *, tidied(cell) AS value FROM raw_cells)
    WHERE value != ''
    GROUP BY source_name, column_name, value
    WINDOW own AS (PARTITION BY source_name, column_name)
)
SELECT c.source_name AS child_source, c.column_name AS child_column,
       p.source_name AS parent_source, p.column_name AS parent_column,
       min(c.n_values) AS child_values, min(p.n_values) AS parent_values,
       count(*) AS shared_values, min(p.n_cells)::BIGINT AS parent_cells,
       10 * shared_values >= 9 * child_values AND 10 * parent_values >= 9 * parent_cells AS is_link
FROM held c JOIN held p ON c.value = p.value AND c.source_name != p.source_name
GROUP BY 1, 2, 3, 4
