WITH numbered (source_name, id, copy_no) AS (
    SELECT 'orders', order_id, row_number() OVER (PARTITION BY t) FROM typed_orders t
    UNION ALL
    SELECT 'order_items', order_id, row_number() OVER (PARTITION BY t) FROM typed_items t
    UNION ALL
    SELECT 'payments', order_id, row_number() OVER (PARTITION BY t) FROM typed_payments t
    UNION ALL
    SELECT 'customers', customer_id, row_number() OVER (PARTITION BY t) FROM typed_customers t
    UNION ALL
    SELECT 'products', product_id, row_number() OVER (PARTITION BY t) FROM typed_products t
),
children (source_name, order_id) AS (
    SELECT 'order_items', order_id FROM clean_items
    UNION ALL
    SELECT 'payments', order_id FROM clean_payments
)
SELECT source_name, trimmed(id) AS key_value, 'duplicate' AS reason FROM numbered WHERE copy_no > 1
UNION ALL
SELECT 'orders', trimmed(order_id), 'invalid_status'
FROM (SELECT DISTINCT * FROM typed_orders)
ANTI JOIN valid_statuses ON status = trimmed(order_status)
UNION ALL
SELECT 'orders', order_id, 'no_items' FROM order_gaps WHERE no_items
UNION ALL
SELECT 'orders', order_id, 'no_payment' FROM order_gaps WHERE no_payment
UNION ALL
SELECT *, 'no_parent_order' FROM children ANTI JOIN clean_orders USING (order_id)
UNION ALL
SELECT *, 'parent_dropped'
FROM children SEMI JOIN clean_orders USING (order_id) ANTI JOIN reconciled_orders USING (order_id)
