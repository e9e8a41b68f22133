-- Every order record with its raw cells bound by header name, and the values they are read as.
WITH bound AS (
    SELECT file_path, line_no, line, header_line, len(cells) AS width, len(header) AS header_width,
           nullif(cells[list_position(header, 'order_id')], '') AS raw_order_id,
           nullif(cells[list_position(header, 'restaurant_id')], '') AS raw_restaurant_id,
           nullif(cells[list_position(header, 'city')], '') AS city,
           nullif(cells[list_position(header, 'status')], '') AS status,
           nullif(cells[list_position(header, 'order_ts')], '') AS raw_order_ts,
           nullif(cells[list_position(header, 'delivered_ts')], '') AS raw_delivered_ts,
           nullif(cells[list_position(header, 'order_value')], '') AS raw_order_value,
           nullif(cells[list_position(header, 'late_delivery')], '') AS raw_late_delivery,
           nullif(cells[list_position(header, 'customer_id')], '') AS raw_customer_id,
           nullif(cells[list_position(header, 'distance_m')], '') AS raw_distance_m,
           nullif(cells[list_position(header, 'note')], '') AS note,
           '^-?\d+$' AS whole,
           '^-?\d{1,16}(\.\d\d?)?$' AS amount,
           '^([1-9]\d{3}|\d[1-9]\d\d|\d\d[1-9]\d|\d{3}[1-9])-\d\d-\d\d[ T]'
               || '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$' AS moment
    FROM {{csv_lines}}
    WHERE source_table = 'order_csv_lines' AND NOT is_header
)
SELECT *,
       TRY_CAST(regexp_extract(raw_order_id, whole) AS BIGINT) AS order_id,
       TRY_CAST(regexp_extract(raw_restaurant_id, whole) AS BIGINT) AS restaurant_id,
       TRY_CAST(regexp_extract(raw_order_ts, moment) AS TIMESTAMP) AS order_ts,
       TRY_CAST(regexp_extract(raw_delivered_ts, moment) AS TIMESTAMP) AS delivered_ts,
       TRY_CAST(regexp_extract(raw_order_value, amount) AS DECIMAL(18, 2)) AS order_value,
       TRY_CAST(regexp_extract(raw_late_delivery, whole) AS INT) AS late_delivery,
       TRY_CAST(regexp_extract(raw_customer_id, whole) AS BIGINT) AS customer_id,
       TRY_CAST(regexp_extract(raw_distance_m, whole) AS INT) AS distance_m
FROM bound
