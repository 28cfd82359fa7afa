SELECT tidied(t.product_category_name) AS product_category_name,
       min(tidied(category_english)) AS english
FROM category_translations t
WHERE tidied(t.product_category_name) != '' AND tidied(category_english) != ''
GROUP BY ALL
