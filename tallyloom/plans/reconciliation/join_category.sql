SELECT * FROM clean_orders LEFT JOIN order_dominant_category USING (order_id)
