SELECT present(order_id) AS order_id,
       item_number,
       present(product_id) AS product_id,
       money(price) AS price,
       money(freight_value) AS freight_value
FROM raw_order_items
