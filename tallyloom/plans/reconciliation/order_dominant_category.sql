SELECT order_id,
       coalesce(first(label ORDER BY label IS NULL, votes DESC, label), 'unknown')
           AS dominant_category
FROM (
    SELECT order_id, product_category_name AS label, count(*) AS votes
    FROM join_products
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY order_id
