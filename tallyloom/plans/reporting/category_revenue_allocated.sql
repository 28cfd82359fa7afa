WITH labels AS (
    SELECT product_id, min(product_category_name) AS label FROM clean_products GROUP BY product_id
),
shares AS (
    SELECT order_id,
           coalesce(label, 'unknown') AS category,
           total_paid::DOUBLE * CASE WHEN sum(price) OVER basket = 0 THEN 1 / count(*) OVER basket
                                     ELSE price / sum(price) OVER basket END AS share
    FROM clean_items
    JOIN payment_summary USING (order_id)
    SEMI JOIN clean_orders USING (order_id)
    LEFT JOIN labels USING (product_id)
    WINDOW basket AS (PARTITION BY order_id)
)
SELECT category,
       count(DISTINCT order_id) AS n_orders,
       count(*) AS item_rows,
       sum(share) AS allocated_revenue
FROM shares
GROUP BY category
