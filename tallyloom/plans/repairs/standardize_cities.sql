WITH spellings AS (
    SELECT customer_state, customer_city, count(*) AS n_rows,
           regexp_replace(strip_accents(customer_city), '[ -]+', ' ', 'g') AS town
    FROM clean_customers
    GROUP BY customer_state, customer_city
)
SELECT * EXCLUDE (town),
       first(customer_city) OVER (
           PARTITION BY customer_state, trimmed(town) ORDER BY n_rows DESC, customer_city
       ) AS standard_city
FROM spellings
