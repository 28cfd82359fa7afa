SELECT o.* RENAME (note AS note_x), c.* EXCLUDE (customer_id) RENAME (note AS note_y)
FROM clean_orders o
LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
