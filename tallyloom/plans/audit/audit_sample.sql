SELECT order_id, dominant_category,
       (row_number() OVER (category ORDER BY sha256(order_id)))::INT AS draw_no,
       count(*) OVER category AS category_orders,
       total_paid
FROM (SELECT DISTINCT order_id, dominant_category, total_paid FROM reconciled_orders)
WINDOW category AS (PARTITION BY dominant_category)
QUALIFY draw_no <= 20
