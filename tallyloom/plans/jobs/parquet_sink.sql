SELECT coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'none') AS purchase_month,
       count(*) AS n_rows,
       count(DISTINCT order_id) AS n_orders,
       sum(total_price) AS total_price,
       sum(total_freight) AS total_freight,
       sum(total_paid) AS total_paid
FROM reconciled_orders
GROUP BY ALL
