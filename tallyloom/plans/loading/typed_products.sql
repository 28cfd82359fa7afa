SELECT * REPLACE (present(product_id) AS product_id,
                  present(product_category_name) AS product_category_name)
FROM raw_products
