SELECT source_name, unnest(names) AS column_name
FROM (
    VALUES ('orders', ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp',
                       'order_delivered_customer_date', 'note']),
           ('order_items', ['order_id', 'item_number', 'product_id', 'price', 'freight_value']),
           ('payments', ['order_id', 'payment_number', 'payment_type', 'payment_installments',
                         'payment_value']),
           ('customers', ['customer_id', 'customer_person_id', 'customer_contact_id',
                          'customer_zip', 'customer_city', 'customer_state', 'note']),
           ('products', ['product_id', 'product_category_name', 'product_weight_g',
                         'product_length_cm', 'product_height_cm', 'product_width_cm'])
) sources (source_name, names)
