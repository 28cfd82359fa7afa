WITH grid AS (
    SELECT customer_state,
           unnest((SELECT list(DISTINCT dominant_category) FROM state_category_revenue))
               AS dominant_category
    FROM (SELECT DISTINCT customer_state FROM state_category_revenue)
)
SELECT customer_state, dominant_category, coalesce(total_paid, 0) AS total_paid
FROM grid
LEFT JOIN state_category_revenue USING (customer_state, dominant_category)
