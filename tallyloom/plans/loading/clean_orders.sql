SELECT trimmed(t.order_id) AS order_id,
       trimmed(t.customer_id) AS customer_id,
       trimmed(t.order_status) AS order_status,
       iso_time(t.order_purchase_timestamp) AS order_purchase_timestamp,
       iso_time(t.order_delivered_customer_date) AS order_delivered_customer_date,
       trimmed(t.note) AS note
FROM (SELECT DISTINCT * FROM typed_orders) t
WHERE trimmed(t.order_status) IN (FROM valid_statuses)
