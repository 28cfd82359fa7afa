WITH placed AS (
    SELECT customer_state, order_purchase_timestamp::DATE AS purchase_date, total_paid
    FROM reconciled_orders
    WHERE customer_state IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
span AS (
    SELECT generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY) FROM placed
),
grid AS (
    SELECT customer_state, unnest((FROM span))::DATE AS purchase_date
    FROM (SELECT DISTINCT customer_state FROM placed)
),
days AS (
    SELECT customer_state, purchase_date,
           count(total_paid) AS order_count,
           coalesce(sum(total_paid), 0) AS revenue
    FROM grid LEFT JOIN placed USING (customer_state, purchase_date)
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER (PARTITION BY customer_state ORDER BY purchase_date ROWS 6 PRECEDING)
           AS revenue_7d
FROM days
