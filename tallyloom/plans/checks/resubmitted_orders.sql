WITH baskets AS (
    SELECT order_id,
           list((product_id, price) ORDER BY product_id, price) AS basket,
           sum(price) AS total_price
    FROM clean_items
    GROUP BY order_id
),
lined_up AS (
    SELECT *,
           lag(order_id) OVER line AS previous_order_id,
           date_diff('microsecond', lag(order_purchase_timestamp) OVER line, order_purchase_timestamp)
               AS gap
    FROM resolve_key_conflicts
    JOIN baskets USING (order_id)
    WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    WINDOW line AS (PARTITION BY customer_id, basket ORDER BY order_purchase_timestamp, order_id)
)
SELECT order_id, previous_order_id, customer_id, gap // 1000000 AS gap_seconds, total_price
FROM lined_up
WHERE gap <= 600 * 1000000
