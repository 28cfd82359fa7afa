SELECT * FROM melt_crosstab QUALIFY dense_rank() OVER (ORDER BY customer_state) <= 10
