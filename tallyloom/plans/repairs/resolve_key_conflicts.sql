SELECT *, count(*) OVER (PARTITION BY order_id) AS n_candidates
FROM clean_orders
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY list_count([customer_id, order_purchase_timestamp::TEXT,
                         order_delivered_customer_date::TEXT, note]) DESC,
             customer_id, order_status, order_purchase_timestamp, order_delivered_customer_date, note)
