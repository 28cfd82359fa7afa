SELECT order_id,
       sum(paid) AS total_paid,
       first(payment_type ORDER BY payment_type IS NULL, votes DESC, payment_type) AS payment_type
FROM (
    SELECT trimmed(t.order_id) AS order_id, trimmed(t.payment_type) AS payment_type,
           sum(greatest(coalesce(payment_value, 0), 0)) AS paid, count(*) AS votes
    FROM (FROM typed_payments UNION SELECT * EXCLUDE (received_at) FROM typed_late_payments) t
    GROUP BY ALL
)
GROUP BY order_id
