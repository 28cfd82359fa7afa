SELECT o.* RENAME (note AS note_x),
       total_price, total_freight, n_items, total_paid, payment_type,
       c.* EXCLUDE (customer_id) RENAME (note AS note_y),
       dominant_category
FROM clean_orders o
JOIN item_totals USING (order_id)
JOIN payment_summary USING (order_id)
JOIN order_dominant_category USING (order_id)
LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
