WITH checks (subject, defect, defective_rows, checked_rows, limit_pct) AS (
    SELECT source_name, 'repeated_row', duplicates_dropped, rows_before, 5::DOUBLE
    FROM duplicate_counts
    UNION ALL
    SELECT link, 'null_key', null_key_rows, child_rows, 2 FROM referential_integrity
    UNION ALL
    SELECT link, 'no_parent', orphan_rows, child_rows, 10 FROM referential_integrity
    UNION ALL
    SELECT link, 'several_parents', multi_match_rows, child_rows, 5 FROM referential_integrity
)
SELECT *, 100 * defective_rows <= limit_pct * checked_rows AS passed FROM checks
