SELECT * FROM typed_orders WHERE order_status IN (FROM valid_statuses)
