WITH unreadable AS (
    SELECT source_name, file_name, line_no,
           string_agg(column_name, ',' ORDER BY column_name) AS names
    FROM delivered_cells
    WHERE present(value) IS NOT NULL AND CASE
        WHEN source_name = 'order_items' AND column_name IN ('price', 'freight_value')
          OR source_name = 'payments' AND column_name = 'payment_value'
            THEN money(value) IS NULL
        WHEN source_name = 'orders'
         AND column_name IN ('order_purchase_timestamp', 'order_delivered_customer_date')
            THEN iso_time(value) IS NULL END
    GROUP BY ALL
)
SELECT source_name, file_name, line_no,
       CASE WHEN NOT accepted THEN 'file_rejected'
            WHEN NOT well_formed THEN 'malformed'
            ELSE 'bad_value' END AS reason,
       CASE WHEN reason = 'bad_value' THEN names END AS bad_columns,
       line_text
FROM delivered_records
LEFT JOIN unreadable USING (source_name, file_name, line_no)
WHERE NOT accepted OR NOT well_formed OR names IS NOT NULL
