WITH elections AS (
    SELECT customer_zip,
           first(customer_state ORDER BY n DESC, customer_state) AS winner,
           max(n) AS most,
           sum(n)::BIGINT AS total
    FROM (
        SELECT customer_zip, customer_state, count(*) AS n
        FROM clean_customers
        WHERE customer_state NOT IN ('UNKNOWN', '') AND customer_zip != ''
        GROUP BY ALL
    )
    GROUP BY customer_zip
)
SELECT customer_id, customer_zip, winner AS filled_state,
       coalesce(most, 0) AS votes_for, coalesce(total, 0) AS votes_total
FROM clean_customers
LEFT JOIN elections USING (customer_zip)
WHERE customer_state IN ('UNKNOWN', '')
