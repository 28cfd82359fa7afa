SELECT customer_state,
       list(dominant_category ORDER BY dominant_category) AS categories,
       list(total_paid ORDER BY dominant_category) AS cells
FROM melt_crosstab
GROUP BY customer_state
