SELECT order_id, item_number,
       CASE WHEN b BETWEEN 12 AND 21 THEN '  ' || product_id || '  '
            WHEN b BETWEEN 22 AND 31 THEN upper(product_id)
            ELSE product_id END AS product_id,
       if(b <= 7, NULL, price) AS price,
       if(b BETWEEN 8 AND 11, -5, freight_value) AS freight_value
FROM (SELECT *, bucket(order_id) AS b FROM clean_items)
