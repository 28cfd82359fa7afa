WITH dated AS (
    SELECT trimmed(t.order_id) AS order_id,
           trimmed(t.customer_id) AS customer_id,
           trimmed(t.order_status) AS order_status,
           purchase.parsed AS order_purchase_timestamp,
           delivery.parsed AS order_delivered_customer_date,
           trimmed(t.note) AS note
    FROM (SELECT DISTINCT * FROM typed_orders) t
    LEFT JOIN time_readings purchase ON purchase.written = t.order_purchase_timestamp
    LEFT JOIN time_readings delivery ON delivery.written = t.order_delivered_customer_date
    WHERE trimmed(t.order_status) IN (FROM valid_statuses)
),
one_order AS (
    SELECT * FROM dated
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY list_count([customer_id, order_purchase_timestamp::TEXT,
                             order_delivered_customer_date::TEXT, note]) DESC,
                 customer_id, order_status, order_purchase_timestamp,
                 order_delivered_customer_date, note)
),
one_customer AS (
    SELECT * FROM clean_customers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY list_count([customer_person_id, customer_contact_id, customer_zip, note]) DESC,
                 customer_person_id, customer_contact_id, customer_zip,
                 customer_city, customer_state, note)
),
one_product AS (
    SELECT product_id, coalesce(english, product_category_name) AS label
    FROM clean_products
    LEFT JOIN english_names USING (product_category_name)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id
        ORDER BY list_count([product_weight_g, product_length_cm,
                             product_height_cm, product_width_cm]) DESC, label)
),
categories AS (
    SELECT order_id, first(label ORDER BY votes DESC, label) AS label
    FROM (
        SELECT order_id, label, count(*) AS votes
        FROM clean_items JOIN one_product USING (product_id)
        GROUP BY ALL
    )
    GROUP BY order_id
)
SELECT o.* RENAME (note AS note_x),
       total_price, total_freight, n_items, total_paid, payment_type,
       c.* EXCLUDE (customer_id) RENAME (note AS note_y),
       coalesce(label, 'unknown') AS dominant_category
FROM one_order o
JOIN item_totals USING (order_id)
JOIN payment_summary USING (order_id)
LEFT JOIN categories USING (order_id)
LEFT JOIN one_customer c ON o.customer_id = c.customer_id
