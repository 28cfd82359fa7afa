SELECT * REPLACE (iso_time(order_purchase_timestamp) AS order_purchase_timestamp,
                  iso_time(order_delivered_customer_date) AS order_delivered_customer_date)
FROM typed_orders
