SELECT source_name, order_id, count(*) AS extra_rows, sum(amount) AS extra_amount
FROM (
    SELECT 'order_items' AS source_name, order_id, price::DECIMAL(28, 2) + freight_value AS amount
    FROM clean_items t
    QUALIFY row_number() OVER (PARTITION BY t) > 1
    UNION ALL
    SELECT 'payments', order_id, payment_value
    FROM clean_payments t
    QUALIFY row_number() OVER (PARTITION BY t) > 1
)
WHERE order_id IS NOT NULL
GROUP BY ALL
