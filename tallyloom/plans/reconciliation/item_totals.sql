SELECT order_id,
       sum(price) AS total_price,
       sum(freight_value) AS total_freight,
       count(product_id) AS n_items
FROM clean_items
WHERE order_id IS NOT NULL
GROUP BY order_id
