SELECT customer_state,
       (row_number() OVER (state ORDER BY total_paid DESC, dominant_category))::INT AS place,
       dominant_category,
       total_paid,
       total_paid / nullif(sum(total_paid) OVER state, 0) AS state_share
FROM state_category_revenue
WINDOW state AS (PARTITION BY customer_state)
QUALIFY place <= 3
