SELECT order_id, customer_id, order_status, order_purchase_timestamp,
       NOT EXISTS (FROM clean_items i WHERE i.order_id = o.order_id) AS no_items,
       NOT EXISTS (FROM clean_payments p WHERE p.order_id = o.order_id) AS no_payment
FROM clean_orders o
