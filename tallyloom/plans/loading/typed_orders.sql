SELECT present(order_id) AS order_id,
       present(customer_id) AS customer_id,
       present(order_status) AS order_status,
       present(order_purchase_timestamp) AS order_purchase_timestamp,
       present(order_delivered_customer_date) AS order_delivered_customer_date,
       present(note) AS note
FROM raw_orders
