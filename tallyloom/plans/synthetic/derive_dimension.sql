SELECT DISTINCT customer_id,
       ['velodrim', 'Vila Torquel', ' Zanuz Alta', NULL][1 + bucket(customer_id) % 4] AS customer_city,
       ['VK', 'LQ', 'TZ', 'OJ', 'vk', 'lq', NULL][1 + bucket(customer_id) % 7] AS customer_state
FROM clean_orders
WHERE customer_id IS NOT NULL
