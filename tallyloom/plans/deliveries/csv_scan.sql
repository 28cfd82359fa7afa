SELECT file_name, line_no,
       present(order_id) AS order_id,
       present(item_number) AS item_number,
       present(product_id) AS product_id,
       money(price) AS price,
       money(freight_value) AS freight_value
FROM (
    SELECT file_name, line_no,
           cell['order_id'] AS order_id, cell['item_number'] AS item_number,
           cell['product_id'] AS product_id, cell['price'] AS price,
           cell['freight_value'] AS freight_value
    FROM delivered_records
    WHERE source_name = 'order_items' AND accepted AND well_formed
)
