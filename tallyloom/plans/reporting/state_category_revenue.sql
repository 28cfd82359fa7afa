SELECT customer_state, dominant_category, sum(total_paid) AS total_paid
FROM reconciled_orders
WHERE customer_state IS NOT NULL
GROUP BY ALL
