WITH dated AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS bought
    FROM reconciled_orders WHERE order_purchase_timestamp IS NOT NULL
),
steps AS (
    SELECT bought AS purchase_month, lag(bought) OVER (ORDER BY bought) AS previous_month,
           count(*) AS n_rows, lag(count(*)) OVER (ORDER BY bought) AS previous_rows
    FROM dated GROUP BY bought
    QUALIFY previous_month IS NOT NULL
),
cells AS (
    SELECT bought,
           unnest(['order_status', 'payment_type', 'customer_state', 'dominant_category',
                   'total_paid']) AS column_name,
           unnest([order_status, payment_type, customer_state, dominant_category, NULL]) AS label,
           unnest([NULL, NULL, NULL, NULL, total_paid]) AS amount
    FROM dated
),
gaps AS (
    SELECT column_name, purchase_month,
           sum(if(bought = purchase_month, 1 / n_rows, -1 / previous_rows)) AS gap,
           sum(gap) OVER (PARTITION BY column_name, purchase_month ORDER BY amount) AS gap_so_far
    FROM steps JOIN cells ON bought IN (purchase_month, previous_month)
    GROUP BY column_name, purchase_month, label, amount
)
SELECT column_name, steps.*,
       if(min(column_name) = 'total_paid', max(abs(gap_so_far)), sum(abs(gap)) / 2) AS distance
FROM gaps JOIN steps USING (purchase_month)
GROUP BY ALL
