SELECT *, (2000 * orders_kept + orders_in) // (2 * orders_in) / 10 AS pct_kept
FROM (
    SELECT coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'none') AS purchase_month,
           count(*) AS orders_in,
           count(*) FILTER (o.no_items) AS no_items,
           count(*) FILTER (o.no_payment) AS no_payment,
           count(*) FILTER (c.customer_id IS NULL) AS no_customer,
           count(*) FILTER (NOT o.no_items AND NOT o.no_payment) AS orders_kept
    FROM order_gaps o
    LEFT JOIN (SELECT DISTINCT customer_id FROM clean_customers) c ON o.customer_id = c.customer_id
    GROUP BY ALL
)
