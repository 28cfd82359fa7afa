WITH items AS (
    SELECT trimmed(product_id) AS product_id, trimmed(order_id) AS order_id, item_number,
           if(price < 0, 0, price) AS known
    FROM (SELECT DISTINCT * FROM typed_items)
),
sales AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id ORDER BY purchase_time, order_id, item_number, known) AS seq
    FROM items
    JOIN (
        SELECT order_id, min(order_purchase_timestamp) AS purchase_time FROM clean_orders GROUP BY 1
    ) USING (order_id)
    WHERE product_id IS NOT NULL AND purchase_time IS NOT NULL
),
points AS (
    SELECT product_id, seq AS x, known::DOUBLE AS y FROM sales WHERE known IS NOT NULL
)
SELECT s.product_id, seq, purchase_time, order_id, item_number,
       coalesce(known::DOUBLE, a.y + (b.y - a.y) * (seq - a.x) / (b.x - a.x)) AS price,
       known IS NULL AND price IS NOT NULL AS interpolated
FROM sales s
ASOF LEFT JOIN points a ON s.product_id = a.product_id AND s.seq > a.x
ASOF LEFT JOIN points b ON s.product_id = b.product_id AND s.seq < b.x
