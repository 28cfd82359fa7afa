SELECT * FROM join_item_totals LEFT JOIN payment_summary USING (order_id)
