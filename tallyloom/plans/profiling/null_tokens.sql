SELECT source_name, column_name,
       CASE WHEN cell IS NULL THEN '(null)' WHEN bare = '' THEN '(empty)' ELSE bare END AS token,
       count(*) - count(present(cell)) AS n_missing,
       count(present(cell)) AS n_escaped
FROM (SELECT *, trimmed(cell) AS bare FROM raw_cells)
WHERE present(bare) IS NULL AND NOT regexp_matches(column_name, '_(number|installments|g|cm)$')
GROUP BY ALL
