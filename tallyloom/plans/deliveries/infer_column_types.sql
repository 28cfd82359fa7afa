SELECT source_name, column_name,
       count(*) - count(present(value)) AS n_missing,
       count(present(value)) AS n_present,
       count(*) FILTER (is_number(value)) AS n_number,
       count(*) FILTER (regexp_full_match(trimmed(value), '[+-]?[0-9]+')) AS n_integer,
       count(iso_time(value)) AS n_time,
       CASE WHEN n_present = 0 THEN 'string'
            WHEN 10 * n_integer >= 9 * n_present THEN 'long'
            WHEN 10 * n_number >= 9 * n_present THEN 'double'
            WHEN 10 * n_time >= 9 * n_present THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM delivered_cells
GROUP BY source_name, column_name
