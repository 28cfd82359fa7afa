WITH earlier AS (
    SELECT order_id, count(*) AS n, sum(total_paid) AS revenue,
           list_sort(list(to_json(t)::TEXT)) AS content,
           list_sort(list(DISTINCT order_status)) AS statuses
    FROM reconciled_orders t
    GROUP BY order_id
),
later AS (
    SELECT order_id, count(*) AS n, sum(total_paid) AS revenue,
           list_sort(list(to_json(t)::TEXT)) AS content,
           list_sort(list(DISTINCT order_status)) AS statuses
    FROM incremental_reconcile t
    GROUP BY order_id
)
SELECT order_id,
       CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       coalesce(a.n, 0) AS rows_before,
       coalesce(b.n, 0) AS rows_after,
       coalesce(a.revenue, 0) AS revenue_before,
       coalesce(b.revenue, 0) AS revenue_after,
       a.statuses != b.statuses AS status_changed
FROM earlier a
FULL JOIN later b USING (order_id)
WHERE a.content IS DISTINCT FROM b.content
