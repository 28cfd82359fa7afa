SELECT i.*, p.* EXCLUDE (product_id)
FROM clean_items i
LEFT JOIN clean_products p ON i.product_id = p.product_id
