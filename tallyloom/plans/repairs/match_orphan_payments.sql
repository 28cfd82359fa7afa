-- Ids that are one edit apart share their first or their last half. DuckDB measures the distance in
-- bytes, so this statement holds for ASCII ids only.
WITH orphans AS (
    SELECT order_id AS payment_order_id, total_paid, lower(order_id) AS id
    FROM payment_summary
    ANTI JOIN (SELECT DISTINCT tidied(order_id) AS order_id FROM raw_orders) USING (order_id)
),
unpaid AS (
    SELECT DISTINCT order_id, lower(order_id) AS id, unnest(range(-1, 2)) + length(order_id) AS n
    FROM clean_orders ANTI JOIN payment_summary USING (order_id)
),
candidates AS (
    SELECT payment_order_id, order_id, total_paid, levenshtein(a.id, b.id)::INT AS distance
    FROM orphans a JOIN unpaid b ON left(a.id, length(a.id) // 2) = left(b.id, n // 2)
    UNION
    SELECT payment_order_id, order_id, total_paid, levenshtein(a.id, b.id)::INT
    FROM orphans a JOIN unpaid b ON right(a.id, length(a.id) // 2) = right(b.id, n // 2)
)
SELECT payment_order_id, order_id, distance, total_paid,
       total_price + total_freight AS billed,
       coalesce(abs(billed - total_paid) <= 0.01, false) AS amounts_agree
FROM candidates
LEFT JOIN item_totals USING (order_id)
WHERE distance <= 1
