SELECT CASE WHEN ends_with(metric, '_in') THEN 'source_volumes' ELSE 'outcome' END AS section,
       'all' AS row_key, metric, value
FROM (SELECT COLUMNS(*)::DECIMAL(38, 2) FROM reconciliation_stats)
UNPIVOT (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'monthly', strftime(order_purchase_timestamp, '%Y-%m'), 'order_count', order_count
FROM monthly_volume
UNION ALL
SELECT 'monthly', strftime(order_purchase_timestamp, '%Y-%m'), 'revenue', revenue
FROM monthly_volume
UNION ALL
SELECT 'state_category', * FROM pivot_first_rows
