SELECT present(order_id) AS order_id,
       payment_number,
       present(payment_type) AS payment_type,
       payment_installments,
       money(payment_value) AS payment_value
FROM raw_payments
