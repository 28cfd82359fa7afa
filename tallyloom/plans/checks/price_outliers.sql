WITH priced AS (
    SELECT * EXCLUDE (freight_value) FROM clean_items WHERE price > 0
),
medians AS (
    SELECT product_id,
           list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price,
           count(*) AS n_prices
    FROM priced
    GROUP BY product_id
)
SELECT *,
       CASE WHEN price > 10 * median_price::DECIMAL(28, 2) THEN 'high'
            WHEN 10 * price::DECIMAL(28, 2) < median_price THEN 'low' END AS direction
FROM priced
JOIN medians USING (product_id)
WHERE n_prices >= 5 AND direction IS NOT NULL
