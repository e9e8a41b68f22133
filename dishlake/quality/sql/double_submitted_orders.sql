SELECT order_id, customer_id, restaurant_id, order_value::DOUBLE AS order_value, order_ts,
       lag(order_id) OVER basket AS previous_order_id,
       (epoch_us(order_ts) - epoch_us(lag(order_ts) OVER basket)) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT order_id, customer_id, restaurant_id, order_value, order_ts FROM food_orders)
WHERE COLUMNS(*) IS NOT NULL
WINDOW basket AS (PARTITION BY customer_id, restaurant_id, order_value ORDER BY order_ts, order_id)
QUALIFY previous_order_id <> order_id AND gap_seconds <= 120
