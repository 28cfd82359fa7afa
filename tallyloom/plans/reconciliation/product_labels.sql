SELECT product_id, product_category_name AS category FROM clean_products
