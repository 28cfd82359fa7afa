SELECT trimmed(order_id) AS order_id,
       item_number,
       trimmed(product_id) AS product_id,
       greatest(coalesce(price, 0), 0) AS price,
       coalesce(freight_value, 0) AS freight_value
FROM (SELECT DISTINCT * FROM typed_items)
