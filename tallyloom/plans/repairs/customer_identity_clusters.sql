WITH RECURSIVE holdings AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT DISTINCT customer_id, unnest([1, 2]) AS kind,
               unnest([customer_person_id, customer_contact_id]) AS token
        FROM clean_customers
        WHERE customer_id IS NOT NULL
    )
    WHERE token != ''
    QUALIFY count(*) OVER (PARTITION BY kind, token) <= 20
),
links AS MATERIALIZED (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM holdings a JOIN holdings b USING (kind, token)
),
-- An id spreads along the links for as long as it is smaller than the ids that it meets.
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM clean_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT there, origin FROM reached JOIN links ON customer_id = here WHERE origin < there
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY customer_id)
