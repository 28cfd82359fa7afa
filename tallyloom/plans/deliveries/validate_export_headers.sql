WITH required (source_name, names) AS (
    VALUES ('orders', ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp']),
           ('order_items', ['order_id', 'product_id', 'price', 'freight_value']),
           ('payments', ['order_id', 'payment_type', 'payment_value']),
           ('customers', ['customer_id', 'customer_city', 'customer_state']),
           ('products', ['product_id', 'product_category_name'])
)
SELECT source_name, file_name,
       coalesce(array_to_string([n FOR n IN names IF n NOT IN header], ','), '') AS missing_columns,
       names IS NOT NULL AND missing_columns = '' AS accepted,
       n_records
FROM file_headers
LEFT JOIN required USING (source_name)
