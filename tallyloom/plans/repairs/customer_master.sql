WITH offers AS (
    SELECT cluster_id, cluster_size, customer_state, standard_city, customer_zip, count(*) AS n,
           (customer_state NOT IN ('UNKNOWN', ''))::INT + (standard_city NOT IN ('unknown', ''))::INT
               + (coalesce(customer_zip, '') != '')::INT AS known
    FROM clean_customers
    JOIN standardize_cities USING (customer_state, customer_city)
    JOIN customer_identity_clusters USING (customer_id)
    GROUP BY ALL
),
purchases AS (
    SELECT cluster_id, count(*) AS n_orders, sum(total_paid) AS revenue,
           max(order_purchase_timestamp) AS last_purchase
    FROM resolve_key_conflicts
    JOIN (SELECT DISTINCT order_id, total_paid FROM reconciled_orders) USING (order_id)
    JOIN customer_identity_clusters USING (customer_id)
    GROUP BY cluster_id
)
SELECT cluster_id AS master_id, cluster_size AS n_accounts,
       customer_state, standard_city AS customer_city, customer_zip,
       coalesce(n_orders, 0) AS n_orders, coalesce(revenue, 0) AS revenue, last_purchase
FROM offers LEFT JOIN purchases USING (cluster_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY cluster_id ORDER BY known DESC, n DESC, customer_state, standard_city, customer_zip)
