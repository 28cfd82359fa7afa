SELECT order_id,
       sum(paid) AS total_paid,
       first(payment_type ORDER BY payment_type IS NULL, votes DESC, payment_type) AS payment_type
FROM (
    SELECT order_id, payment_type, sum(payment_value) AS paid, count(*) AS votes
    FROM clean_payments
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY order_id
