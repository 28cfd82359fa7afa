SELECT * FROM order_gaps WHERE no_items OR no_payment
