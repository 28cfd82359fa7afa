SELECT * REPLACE (present(order_id) AS order_id,
                  present(payment_type) AS payment_type,
                  money(payment_value) AS payment_value)
FROM late_payments
