WITH kept AS (
    SELECT 'orders' AS source_name, *
    FROM (
        SELECT DISTINCT trimmed(order_id) AS key_value, * FROM typed_orders
        WHERE trimmed(order_status) IN (FROM valid_statuses)
    )
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (key_value))))
    UNION ALL
    SELECT 'order_items', *
    FROM (SELECT DISTINCT trimmed(order_id) AS key_value, COLUMNS(*)::TEXT FROM typed_items)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (key_value))))
    UNION ALL
    SELECT 'payments', *
    FROM (SELECT DISTINCT trimmed(order_id) AS key_value, COLUMNS(*)::TEXT FROM typed_payments)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (key_value))))
    UNION ALL
    SELECT 'customers', *
    FROM (SELECT DISTINCT trimmed(customer_id) AS key_value, * FROM typed_customers)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (key_value))))
    UNION ALL
    SELECT 'products', *
    FROM (SELECT DISTINCT trimmed(product_id) AS key_value, COLUMNS(*)::TEXT FROM typed_products)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (key_value))))
),
compared AS (
    SELECT *,
           column_name IN ('order_purchase_timestamp', 'order_delivered_customer_date') AS is_time,
           column_name IN ('price', 'payment_value') AS is_floored,
           CASE WHEN is_time THEN if(iso_time(old_value) IS NULL, NULL, old_value)
                WHEN is_floored THEN if(old_value NOT LIKE '-%', old_value, '0.00')
                WHEN column_name = 'freight_value' THEN coalesce(old_value, '0.00')
                WHEN column_name = 'customer_city' THEN lower(coalesce(bare, 'unknown'))
                WHEN column_name = 'customer_state' THEN upper(coalesce(bare, 'unknown'))
                WHEN column_name = 'product_category_name' THEN coalesce(bare, 'uncategorized')
                ELSE bare END AS new_value
    FROM (SELECT *, trimmed(old_value) AS bare FROM kept)
)
SELECT source_name, key_value, column_name,
       CASE WHEN old_value IS NULL THEN 'filled'
            WHEN is_floored THEN 'clipped'
            WHEN is_time THEN 'time_lost'
            WHEN new_value != bare THEN 'recased'
            ELSE 'trimmed' END AS change_kind,
       old_value, new_value
FROM compared
WHERE old_value IS DISTINCT FROM new_value
