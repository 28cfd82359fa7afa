SELECT * EXCLUDE (customer_id, note)
FROM (
    SELECT *, unnest([
        CASE WHEN order_purchase_timestamp IS NULL THEN 'no_purchase_time' END,
        CASE WHEN order_delivered_customer_date::DATE < order_purchase_timestamp::DATE
             THEN 'delivered_before_purchase' END,
        CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NULL
             THEN 'delivered_without_date' END,
        CASE WHEN order_status IN ('processing', 'invoiced', 'shipped')
              AND order_delivered_customer_date IS NOT NULL THEN 'date_without_delivery' END
    ]) AS problem
    FROM clean_orders
)
WHERE problem IS NOT NULL
