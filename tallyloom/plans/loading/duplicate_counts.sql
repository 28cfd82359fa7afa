SELECT *, rows_before - rows_after AS duplicates_dropped
FROM (
    SELECT 'orders' AS source_name, count(*) AS rows_before, count(DISTINCT t) AS rows_after
    FROM typed_orders t
    UNION ALL SELECT 'order_items', count(*), count(DISTINCT t) FROM typed_items t
    UNION ALL SELECT 'payments', count(*), count(DISTINCT t) FROM typed_payments t
    UNION ALL SELECT 'customers', count(*), count(DISTINCT t) FROM typed_customers t
    UNION ALL SELECT 'products', count(*), count(DISTINCT t) FROM typed_products t
)
