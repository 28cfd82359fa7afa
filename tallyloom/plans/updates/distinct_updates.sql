SELECT update_id,
       tidied(order_id) AS order_id,
       tidied(customer_id) AS customer_id,
       tidied(order_status) AS order_status,
       iso_time(order_purchase_timestamp) AS order_purchase_timestamp,
       iso_time(order_delivered_customer_date) AS order_delivered_customer_date,
       tidied(note) AS note,
       changed_at,
       received_at
FROM (SELECT DISTINCT * FROM order_updates)
