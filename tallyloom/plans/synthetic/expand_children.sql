SELECT order_id, unnest(generate_series(1, n_children))::INT AS child_no, n_children
FROM (
    SELECT DISTINCT order_id, (1 + bucket(order_id) % 3)::INT AS n_children
    FROM clean_orders
    WHERE bucket(order_id) >= 30
)
