SELECT * FROM clean_orders LEFT JOIN item_totals USING (order_id)
