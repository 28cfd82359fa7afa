SELECT *,
       CASE WHEN orders_in = 0 THEN 0
            ELSE (2000 * orders_after_join + orders_in) // (2 * orders_in) / 10 END AS pct_reconciled
FROM (
    SELECT count(*) AS orders_in,
           (SELECT count(*) FROM clean_items) AS order_items_in,
           (SELECT count(*) FROM clean_payments) AS payments_in,
           (SELECT count(*) FROM reconciled_orders) AS orders_after_join,
           count(*) FILTER (no_items) AS orders_dropped_no_items,
           count(*) FILTER (no_payment) AS orders_dropped_no_payment
    FROM order_gaps
)
