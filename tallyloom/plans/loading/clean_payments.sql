SELECT trimmed(order_id) AS order_id,
       payment_number,
       trimmed(payment_type) AS payment_type,
       payment_installments,
       greatest(coalesce(payment_value, 0), 0) AS payment_value
FROM dedup_rows
