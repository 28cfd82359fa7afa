SELECT * REPLACE (coalesce(product_category_name, 'uncategorized') AS product_category_name)
FROM typed_products
