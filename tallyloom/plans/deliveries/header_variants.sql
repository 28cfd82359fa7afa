WITH layouts (source_name, usual) AS (
    VALUES ('orders', ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp',
                       'order_delivered_customer_date', 'note']),
           ('order_items', ['order_id', 'item_number', 'product_id', 'price', 'freight_value']),
           ('payments', ['order_id', 'payment_number', 'payment_type', 'payment_installments',
                         'payment_value']),
           ('customers', ['customer_id', 'customer_person_id', 'customer_contact_id',
                          'customer_zip', 'customer_city', 'customer_state', 'note']),
           ('products', ['product_id', 'product_category_name', 'product_weight_g',
                         'product_length_cm', 'product_height_cm', 'product_width_cm'])
),
variants AS (
    SELECT source_name, min(file_name) AS first_file, count(*) AS n_files, accepted,
           [n FOR n, i IN header IF list_position(header, n) = i] AS names
    FROM file_headers
    JOIN validate_export_headers USING (source_name, file_name)
    SEMI JOIN (FROM export_lines WHERE line_no = 1) USING (source_name, file_name)
    GROUP BY source_name, header, accepted
)
SELECT source_name, first_file, n_files, accepted,
       coalesce(array_to_string([n FOR n IN usual IF n NOT IN names], ','), '') AS absent_columns,
       coalesce(array_to_string([n FOR n IN names IF n NOT IN usual], ','), '') AS extra_columns,
       [n FOR n IN names IF n IN usual] != [n FOR n IN usual IF n IN names] AS reordered
FROM variants
JOIN layouts USING (source_name)
