WITH aged AS (
    SELECT order_id,
           bool_or(order_status = 'canceled') AS is_canceled,
           (max(min(order_purchase_timestamp)) OVER ())::DATE - min(order_purchase_timestamp)::DATE
               AS age
    FROM clean_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT CASE WHEN age > 365 THEN 366 WHEN age > 90 THEN 91 WHEN age > 60 THEN 61
            WHEN age > 30 THEN 31 WHEN age >= 0 THEN 0 END AS min_age_days,
       count(*) - count(total_paid) AS unpaid_orders,
       count(total_paid) AS underpaid_orders,
       sum(total_price + total_freight - coalesce(total_paid, 0)) AS open_amount
FROM aged
JOIN item_totals USING (order_id)
LEFT JOIN payment_totals USING (order_id)
WHERE NOT is_canceled AND total_price + total_freight - coalesce(total_paid, 0) > 0.01
GROUP BY ALL
