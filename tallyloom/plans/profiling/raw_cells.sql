-- Every cell of the five raw exports as text.
SELECT 'orders' AS source_name, *
FROM raw_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'order_items', * FROM (SELECT COLUMNS(*)::TEXT FROM raw_order_items)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'payments', * FROM (SELECT COLUMNS(*)::TEXT FROM raw_payments)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'customers', *
FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'products', * FROM (SELECT COLUMNS(*)::TEXT FROM raw_products)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
