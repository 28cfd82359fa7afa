-- Each time text in the raw orders, with the first format that fits it.
WITH texts AS (
    SELECT DISTINCT unnest([order_purchase_timestamp, order_delivered_customer_date]) AS written
    FROM raw_orders
),
attempts AS (
    SELECT written, unnest(range(1, 6))::INT AS format_no, unnest([
        iso_time(bare),
        CASE WHEN shape = '99/99/9999 99:99:99' THEN try_strptime(bare, '%d/%m/%Y %H:%M:%S') END,
        CASE WHEN shape = '99/99/9999 99:99:99' THEN try_strptime(bare, '%m/%d/%Y %H:%M:%S') END,
        CASE WHEN shape = '9999/99/99 99:99:99' THEN try_strptime(bare, '%Y/%m/%d %H:%M:%S') END,
        CASE WHEN shape = '99.99.9999' THEN try_strptime(bare, '%d.%m.%Y') END
    ]) AS parsed
    FROM (
        SELECT written, trimmed(written) AS bare, regexp_replace(bare, '[0-9]', '9', 'g') AS shape
        FROM texts
    )
)
SELECT written, arg_min(parsed, format_no) AS parsed, min(format_no) AS format_no
FROM attempts
WHERE year(parsed) > 0
GROUP BY written
