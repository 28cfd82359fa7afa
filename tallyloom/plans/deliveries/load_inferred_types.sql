WITH columns AS (
    SELECT DISTINCT source_name, unnest(header) AS column_name
    FROM file_headers JOIN validate_export_headers USING (source_name, file_name)
    WHERE accepted
),
cells AS (
    SELECT source_name, file_name, line_no, column_name, present(value) AS text, tidied(value) AS bare
    FROM (
        SELECT *, cell[column_name] AS value FROM delivered_records JOIN columns USING (source_name)
        WHERE accepted AND well_formed AND fields != header)
),
types AS (
    SELECT source_name, column_name,
           list_contains(CASE source_name
               WHEN 'orders' THEN ['order_id', 'customer_id', 'order_status',
                                   'order_purchase_timestamp', 'order_delivered_customer_date']
               WHEN 'order_items' THEN ['order_id', 'product_id', 'price', 'freight_value']
               WHEN 'payments' THEN ['order_id', 'payment_type', 'payment_value']
               WHEN 'customers' THEN ['customer_id', 'customer_zip', 'customer_city', 'customer_state']
               ELSE ['product_id', 'product_category_name'] END, column_name) AS declared,
           CASE WHEN declared
                THEN if(column_name IN ('price', 'freight_value', 'payment_value'), 'money', 'string')
                WHEN bool_and(regexp_full_match(bare, '[+-]?[0-9]+'))
                     AND count(TRY_CAST(bare AS BIGINT)) = count(bare) THEN 'long'
                WHEN bool_and(is_number(bare) AND isfinite(coalesce(TRY_CAST(bare AS DOUBLE), 'inf')))
                     FILTER (bare IS NOT NULL) THEN 'double'
                ELSE 'string' END AS stored_type
    FROM columns LEFT JOIN cells USING (source_name, column_name)
    GROUP BY source_name, column_name
),
records AS (
    SELECT DISTINCT source_name, list({'name': column_name, 'text': CASE stored_type
        WHEN 'money' THEN (money(bare))::TEXT
        WHEN 'long' THEN TRY_CAST(bare AS BIGINT)::TEXT
        WHEN 'double' THEN (TRY_CAST(bare AS DOUBLE) + 0.0)::TEXT
        ELSE text END} ORDER BY column_name) AS record
    FROM cells JOIN types USING (source_name, column_name)
    GROUP BY source_name, file_name, line_no
    HAVING source_name != 'orders'
        OR bool_or(column_name = 'order_status' AND bare IN (FROM valid_statuses))
),
stored (source_name, column_name, text) AS (
    SELECT source_name, unnest(record, recursive := true) FROM records
)
SELECT source_name, column_name, stored_type,
       count(stored.column_name) AS n_rows,
       n_rows - count(text) AS n_null,
       count(DISTINCT trimmed(text)) AS n_distinct,
       sum(TRY_CAST(text AS DOUBLE)) FILTER (stored_type != 'string') AS total
FROM types LEFT JOIN stored USING (source_name, column_name)
WHERE NOT declared
GROUP BY source_name, column_name, stored_type
