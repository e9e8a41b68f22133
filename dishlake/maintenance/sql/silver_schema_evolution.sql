WITH extras AS (
    SELECT file_path, line_no, extra_column, cells[list_position(header, extra_column)] AS extra_value
    FROM (SELECT *, unnest(list_distinct(header)) AS extra_column FROM {{csv_lines}})
    WHERE source_table = 'order_csv_lines' AND NOT is_header AND extra_value <> ''
      AND extra_column NOT IN ('', 'order_id', 'restaurant_id', 'city', 'status', 'order_ts', 'delivered_ts',
                               'order_value', 'late_delivery', 'customer_id', 'distance_m', 'note')
)
SELECT o.file_path, order_id, o.restaurant_id, o.city, status, order_ts, delivered_ts,
       order_value::DOUBLE AS order_value, late_delivery, customer_id, distance_m, note,
       order_ts::DATE AS dt, r.name AS restaurant_name, r.cuisine, extra_column, extra_value
FROM {{order_cells}} o
LEFT JOIN {{bronze_restaurants_load}} r ON r.restaurant_id = o.restaurant_id
LEFT JOIN extras e ON e.file_path = o.file_path AND e.line_no = o.line_no
