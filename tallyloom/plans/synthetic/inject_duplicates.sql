SELECT * FROM clean_orders
UNION ALL
SELECT * FROM clean_orders WHERE bucket(order_id) < 10
