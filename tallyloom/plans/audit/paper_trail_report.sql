WITH reasons AS (
    SELECT source_name, reason, count(r.reason) AS n
    FROM (SELECT DISTINCT source_name FROM source_columns)
    CROSS JOIN (SELECT unnest(['duplicate', 'invalid_status', 'no_items', 'no_payment',
                               'no_parent_order', 'parent_dropped']) AS reason)
    LEFT JOIN rejected_rows r USING (source_name, reason)
    GROUP BY ALL
),
sizes AS (
    SELECT source_name, rows_before, rows_after,
           sum(n)::BIGINT - if(source_name = 'orders', lacking_both, 0) AS rows_rejected,
           rows_before - rows_rejected AS rows_used
    FROM (SELECT DISTINCT source_name, rows_before, rows_after FROM cleaning_audit)
    JOIN reasons USING (source_name)
    CROSS JOIN (SELECT count(*) AS lacking_both FROM order_gaps WHERE no_items AND no_payment)
    GROUP BY source_name, rows_before, rows_after, lacking_both
),
figures (section, row_key, metric, value) AS (
    SELECT 'rows', source_name, unnest(['rows_before', 'rows_after', 'rows_rejected', 'rows_used']),
           unnest([rows_before, rows_after, rows_rejected, rows_used])
    FROM sizes
    UNION ALL
    SELECT 'nulls', source_name || '.' || column_name,
           unnest(['nulls_before', 'nulls_after', 'nulls_filled', 'pct_filled']),
           unnest([nulls_before, nulls_after, nulls_filled, round(pct_filled::DECIMAL(18, 9), 2)])
    FROM cleaning_audit
    UNION ALL
    SELECT 'rejections', * FROM reasons
)
SELECT * REPLACE (value::DECIMAL(38, 2) AS value) FROM figures
