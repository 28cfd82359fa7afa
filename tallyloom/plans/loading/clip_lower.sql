SELECT * REPLACE (CASE WHEN payment_value < 0 THEN 0 ELSE payment_value END AS payment_value)
FROM typed_payments
