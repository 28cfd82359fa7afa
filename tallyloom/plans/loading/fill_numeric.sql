SELECT * REPLACE (coalesce(price, 0) AS price, coalesce(freight_value, 0) AS freight_value)
FROM typed_items
