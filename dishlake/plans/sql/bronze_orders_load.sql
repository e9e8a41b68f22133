SELECT file_path, order_id, restaurant_id, city, status, order_ts, delivered_ts,
       order_value::DOUBLE AS order_value, late_delivery, customer_id, distance_m, note
FROM {{order_cells}}
