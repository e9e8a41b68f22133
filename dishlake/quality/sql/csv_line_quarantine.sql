WITH judged AS (
    SELECT file_path, line_no, line,
           CASE WHEN raw_order_id IS NOT NULL AND order_id IS NULL THEN 'order_id'
                WHEN raw_restaurant_id IS NOT NULL AND restaurant_id IS NULL THEN 'restaurant_id'
                WHEN raw_order_ts IS NOT NULL AND order_ts IS NULL THEN 'order_ts'
                WHEN raw_delivered_ts IS NOT NULL AND delivered_ts IS NULL THEN 'delivered_ts'
                WHEN raw_order_value IS NOT NULL AND order_value IS NULL THEN 'order_value'
                WHEN raw_late_delivery IS NOT NULL AND late_delivery IS NULL THEN 'late_delivery'
                WHEN raw_customer_id IS NOT NULL AND customer_id IS NULL THEN 'customer_id'
                WHEN raw_distance_m IS NOT NULL AND distance_m IS NULL THEN 'distance_m'
           END AS malformed,
           CASE WHEN line = header_line THEN 'repeated_header'
                WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'bad_quoting'
                WHEN width < header_width THEN 'too_few_cells'
                WHEN width > header_width THEN 'too_many_cells'
                WHEN malformed IS NOT NULL THEN 'bad_value'
           END AS reason
    FROM {{order_cells}}
)
SELECT file_path, line_no, line, reason, CASE WHEN reason = 'bad_value' THEN malformed END AS bad_column
FROM judged
WHERE reason IS NOT NULL
