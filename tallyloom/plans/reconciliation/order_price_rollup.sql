SELECT *
FROM typed_orders
LEFT JOIN (
    SELECT order_id, coalesce(sum(price), 0) AS price FROM typed_items GROUP BY order_id
) USING (order_id)
