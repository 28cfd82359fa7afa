SELECT * FROM clean_orders ANTI JOIN clean_items USING (order_id)
