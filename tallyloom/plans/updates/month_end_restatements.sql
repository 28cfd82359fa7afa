-- The books are rebuilt in full for every close.
WITH closes AS (
    SELECT close_month, close_month + INTERVAL 1 MONTH AS cutoff,
           lead(close_month) OVER (ORDER BY close_month) AS next_close
    FROM (
        SELECT date_trunc('month', received_at)::DATE AS close_month FROM order_updates
        UNION
        SELECT date_trunc('month', received_at)::DATE FROM late_payments)
),
known_updates AS (
    SELECT * FROM closes JOIN distinct_updates ON received_at < cutoff
    QUALIFY 1 = row_number() OVER (
        PARTITION BY close_month, order_id ORDER BY changed_at DESC, update_id DESC)
),
known_orders AS (
    SELECT * FROM closes CROSS JOIN clean_orders ANTI JOIN known_updates USING (close_month, order_id)
    UNION ALL BY NAME
    SELECT * FROM known_updates WHERE order_status IN (FROM valid_statuses)
),
known_payments AS (
    SELECT close_month, trimmed(p.order_id) AS order_id,
           sum(greatest(coalesce(payment_value, 0), 0)) AS total_paid
    FROM (
        SELECT close_month, t.* FROM closes CROSS JOIN typed_payments t
        UNION
        SELECT close_month, t.* EXCLUDE (received_at)
        FROM closes JOIN typed_late_payments t ON received_at < cutoff) p
    GROUP BY ALL
),
books AS (
    SELECT close_month, next_close,
           date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
           count(*) AS n, sum(total_paid) AS paid
    FROM known_orders
    JOIN item_totals USING (order_id)
    JOIN known_payments USING (close_month, order_id)
    LEFT JOIN clean_customers USING (customer_id)
    WHERE order_purchase_timestamp < cutoff
    GROUP BY ALL
),
earlier AS (
    SELECT next_close AS close_month, purchase_month, n, paid FROM books WHERE next_close IS NOT NULL
)
SELECT close_month, purchase_month,
       coalesce(books.n, 0) AS order_count, coalesce(books.paid, 0) AS revenue,
       order_count - coalesce(earlier.n, 0) AS count_change,
       revenue - coalesce(earlier.paid, 0) AS revenue_change
FROM books FULL JOIN earlier USING (close_month, purchase_month)
