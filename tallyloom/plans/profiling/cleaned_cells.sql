-- Every cell of the five cleaned sources as text, with its row's key and all of that row as text.
SELECT 'orders' AS source_name, *
FROM (SELECT order_id AS key_value, to_json(t) AS version, COLUMNS(*)::TEXT FROM clean_orders t)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (key_value, version))))
UNION ALL
SELECT 'order_items', *
FROM (SELECT order_id AS key_value, to_json(t) AS version, COLUMNS(*)::TEXT FROM clean_items t)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (key_value, version))))
UNION ALL
SELECT 'payments', *
FROM (SELECT order_id AS key_value, to_json(t) AS version, COLUMNS(*)::TEXT FROM clean_payments t)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (key_value, version))))
UNION ALL
SELECT 'customers', *
FROM (
    SELECT customer_id AS key_value, to_json(t) AS version, COLUMNS(*)::TEXT FROM clean_customers t
)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (key_value, version))))
UNION ALL
SELECT 'products', *
FROM (SELECT product_id AS key_value, to_json(t) AS version, COLUMNS(*)::TEXT FROM clean_products t)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (key_value, version))))
