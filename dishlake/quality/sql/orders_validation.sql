SELECT order_id, restaurant_id, order_ts, drop_date,
       concat_ws(',',
           CASE WHEN order_id IS NULL THEN 'missing_id' END,
           CASE WHEN count(order_id) OVER (PARTITION BY order_id) > 1 THEN 'repeated_id' END,
           CASE WHEN (restaurant_id IN (SELECT restaurant_id FROM restaurants)) IS NOT TRUE
                THEN 'unknown_restaurant' END,
           CASE WHEN order_ts IS NULL OR (status = 'DELIVERED' AND delivered_ts IS NULL)
                THEN 'missing_time' END,
           CASE WHEN delivered_ts < order_ts THEN 'negative_duration' END,
           CASE WHEN (order_value >= 0) IS NOT TRUE THEN 'bad_value' END,
           CASE WHEN (late_delivery IN (0, 1)) IS NOT TRUE THEN 'bad_flag' END) AS reasons
FROM food_orders
QUALIFY reasons <> ''
