SELECT * REPLACE (order_value::DOUBLE AS order_value), count(*) OVER (PARTITION BY order_id) AS versions
FROM food_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY drop_date DESC, delivered_ts DESC, order_value DESC, restaurant_id DESC, city DESC,
             status DESC, order_ts DESC, late_delivery DESC, customer_id DESC, distance_m DESC, note DESC
) = 1
