SELECT if(grouping(purchase_month) = 0, 'm', '-') || if(grouping(customer_state) = 0, 's', '-')
           || if(grouping(dominant_category) = 0, 'c', '-') AS grouped_by,
       purchase_month, customer_state, dominant_category,
       count(*) AS order_count,
       count(DISTINCT customer_id) AS n_customers,
       sum(total_paid) AS revenue
FROM (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
    FROM reconciled_orders
)
GROUP BY CUBE (purchase_month, customer_state, dominant_category)
HAVING count(*) > 0
