SELECT * REPLACE (lower(customer_city) AS customer_city, upper(customer_state) AS customer_state)
FROM typed_customers
