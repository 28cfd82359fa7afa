WITH marked AS (
    SELECT *, order_status IS DISTINCT FROM lag(order_status) OVER timeline AS starts_run
    FROM distinct_updates
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL
    WINDOW timeline AS (PARTITION BY order_id ORDER BY changed_at, update_id)
),
numbered AS (
    SELECT *, count_if(starts_run) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS run
    FROM marked
)
SELECT order_id, run::INT AS version_no, order_status,
       min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY order_id ORDER BY run) AS valid_to,
       count(*) AS n_updates
FROM numbered
GROUP BY order_id, run, order_status
