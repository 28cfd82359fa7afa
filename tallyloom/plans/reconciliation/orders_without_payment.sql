SELECT * FROM clean_orders ANTI JOIN clean_payments USING (order_id)
