SELECT *, NULL::TEXT AS storefront, NULL::TEXT AS file_name FROM typed_orders
UNION ALL
SELECT v[1], v[2], v[3], v[4], v[5], v[6], v[7], file_name
FROM (
    SELECT file_name, [
        present(x)
        FOR x IN [cell['order_id'], cell['customer_id'], cell['order_status'],
                  cell['order_purchase_timestamp'], cell['order_delivered_customer_date'],
                  cell['note'], cell['storefront']]
    ] AS v
    FROM delivered_records
    WHERE source_name = 'orders' AND accepted AND well_formed
)
