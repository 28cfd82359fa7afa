SELECT * REPLACE (
    trimmed(product_id) AS product_id,
    coalesce(trimmed(product_category_name), 'uncategorized') AS product_category_name)
FROM (SELECT DISTINCT * FROM typed_products)
