SELECT * FROM clean_orders JOIN item_totals USING (order_id) JOIN payment_summary USING (order_id)
