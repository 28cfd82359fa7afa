SELECT order_id, total_paid FROM payment_summary
