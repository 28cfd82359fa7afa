WITH renamed AS (
    SELECT *, [
        CASE lower(trimmed(n))
            WHEN 'order no' THEN 'order_id' WHEN 'sku' THEN 'product_id'
            WHEN 'unit price' THEN 'price' WHEN 'shipping' THEN 'freight_value'
            ELSE lower(trimmed(n)) END
        FOR n IN header
    ] AS names
    FROM delivered_records
    WHERE source_name = 'order_items' AND well_formed
)
SELECT file_name, line_no,
       present(order_id) AS order_id,
       present(item_number) AS item_number,
       present(product_id) AS product_id,
       money(price) AS price,
       money(freight_value) AS freight_value,
       NOT accepted AS recovered
FROM (
    SELECT file_name, line_no, accepted,
           fields[list_position(names, 'order_id')] AS order_id,
           fields[list_position(names, 'item_number')] AS item_number,
           fields[list_position(names, 'product_id')] AS product_id,
           fields[list_position(names, 'price')] AS price,
           fields[list_position(names, 'freight_value')] AS freight_value
    FROM renamed
    WHERE list_has_all(names, ['order_id', 'product_id', 'price', 'freight_value'])
)
