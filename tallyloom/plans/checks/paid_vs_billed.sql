SELECT DISTINCT order_id,
       total_price + total_freight AS billed,
       total_paid,
       total_paid - billed AS difference,
       CASE WHEN difference < -0.01 THEN 'underpaid'
            WHEN difference > 0.01 THEN 'overpaid'
            ELSE 'balanced' END AS verdict
FROM reconciled_orders
