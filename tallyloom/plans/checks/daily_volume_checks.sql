WITH counts AS (
    SELECT order_purchase_timestamp::DATE AS purchase_date, count(*) AS n
    FROM clean_orders
    GROUP BY ALL
),
days AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE
        AS purchase_date
    FROM counts
)
SELECT *,
       CASE WHEN abs(order_count - usual_count) <= 4 * sqrt(usual_count) THEN 'normal'
            WHEN order_count <= 0.5 * usual_count THEN 'low'
            WHEN order_count >= 1.5 * usual_count THEN 'high'
            ELSE 'normal' END AS verdict
FROM (
    SELECT purchase_date,
           coalesce(n, 0) AS order_count,
           median(n) OVER (ORDER BY purchase_date ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING)
               AS usual_count
    FROM days
    LEFT JOIN counts USING (purchase_date)
)
