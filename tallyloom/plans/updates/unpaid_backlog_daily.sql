WITH unpaid AS (
    SELECT order_id, min(order_purchase_timestamp)::DATE AS opens
    FROM clean_orders ANTI JOIN clean_payments USING (order_id)
    WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY order_id
),
periods AS (
    SELECT opens,
           CASE WHEN paid IS NOT NULL THEN greatest(paid, opens) END AS settles,
           coalesce(total_price + total_freight, 0) AS amount
    FROM unpaid
    LEFT JOIN item_totals USING (order_id)
    LEFT JOIN (
        SELECT tidied(p.order_id) AS order_id, min(received_at)::DATE AS paid
        FROM late_payments p
        GROUP BY ALL
    ) USING (order_id)
),
days AS (
    SELECT unnest(generate_series(min(opens), max(coalesce(settles, opens)), INTERVAL 1 DAY))::DATE
        AS day
    FROM periods
)
SELECT day AS backlog_date,
       count(*) FILTER (opens = day) AS opened,
       count(*) FILTER (settles = day) AS settled,
       count(*) FILTER (settles IS NULL OR settles > day) AS still_open,
       coalesce(sum(amount) FILTER (settles IS NULL OR settles > day), 0) AS open_amount
FROM days
JOIN periods ON opens <= day
GROUP BY day
