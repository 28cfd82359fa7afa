SELECT order_id, payment_type FROM payment_summary
