SELECT DISTINCT * FROM typed_payments
