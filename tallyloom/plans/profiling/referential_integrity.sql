WITH children (link, id) AS (
    SELECT 'items_orders', order_id FROM clean_items
    UNION ALL SELECT 'payments_orders', order_id FROM clean_payments
    UNION ALL SELECT 'orders_customers', customer_id FROM clean_orders
    UNION ALL SELECT 'items_products', product_id FROM clean_items
),
parents (link, id) AS (
    SELECT unnest(['items_orders', 'payments_orders']), order_id FROM clean_orders
    UNION ALL SELECT 'orders_customers', customer_id FROM clean_customers
    UNION ALL SELECT 'items_products', product_id FROM clean_products
),
matched AS (
    SELECT *, (SELECT count(*) FROM parents p WHERE p.link = c.link AND p.id = c.id) AS matches
    FROM children c
),
unused AS (
    SELECT link, count(DISTINCT id) AS n FROM parents ANTI JOIN children USING (link, id) GROUP BY link
)
SELECT link,
       count(matches) AS child_rows,
       count(matches) - count(id) AS null_key_rows,
       count(id) FILTER (matches = 0) AS orphan_rows,
       count(id) FILTER (matches = 1) AS single_match_rows,
       count(id) FILTER (matches > 1) AS multi_match_rows,
       count(DISTINCT id) FILTER (matches = 0) AS orphan_keys,
       coalesce(max(unused.n), 0) AS unused_parent_keys
FROM unnest(['items_orders', 'payments_orders', 'orders_customers', 'items_products']) links (link)
LEFT JOIN matched USING (link)
LEFT JOIN unused USING (link)
GROUP BY link
