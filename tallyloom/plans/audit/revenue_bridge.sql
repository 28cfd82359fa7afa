WITH with_items AS (
    SELECT * FROM clean_payments
    SEMI JOIN clean_orders USING (order_id)
    SEMI JOIN clean_items USING (order_id)
),
stages (stage_no, stage, total) AS (
    SELECT 1, 'raw', sum(payment_value) FROM typed_payments
    UNION ALL
    SELECT 2, 'without_repeats', sum(payment_value) FROM dedup_rows
    UNION ALL
    SELECT 3, 'cleaned', sum(payment_value) FROM clean_payments
    UNION ALL
    SELECT 4, 'valid_order', sum(payment_value)
    FROM clean_payments SEMI JOIN clean_orders USING (order_id)
    UNION ALL
    SELECT 5, 'with_items', sum(payment_value) FROM with_items
    UNION ALL
    SELECT 6, 'order_rows', sum(payment_value) FROM with_items JOIN clean_orders USING (order_id)
    UNION ALL
    SELECT 7, 'reconciled', sum(total_paid) FROM reconciled_orders
    UNION ALL
    SELECT 8, 'dated', sum(revenue) FROM monthly_volume
)
SELECT *, amount - lag(amount) OVER (ORDER BY stage_no) AS delta
FROM (SELECT stage_no, stage, coalesce(total, 0) AS amount FROM stages)
