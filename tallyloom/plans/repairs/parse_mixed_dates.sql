SELECT order_id,
       purchase.parsed AS purchase_time, purchase.format_no AS purchase_format,
       delivery.parsed AS delivered_time, delivery.format_no AS delivered_format
FROM raw_orders
LEFT JOIN time_readings purchase ON purchase.written = order_purchase_timestamp
LEFT JOIN time_readings delivery ON delivery.written = order_delivered_customer_date
