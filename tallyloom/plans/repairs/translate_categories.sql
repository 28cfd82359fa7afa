SELECT product_id, product_category_name,
       coalesce(english, product_category_name) AS category,
       english IS NOT NULL AS translated
FROM clean_products
LEFT JOIN english_names USING (product_category_name)
