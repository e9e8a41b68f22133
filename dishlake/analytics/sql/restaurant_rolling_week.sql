SELECT DISTINCT restaurant_id, dt,
       count(*) OVER week AS orders_7d,
       (sum(order_value) OVER week)::DOUBLE AS gmv_7d,
       avg(seconds) OVER week / 60 AS avg_delivery_mins_7d,
       avg(late::INT) OVER week AS late_rate_7d
FROM {{deliveries}}
WHERE restaurant_id IS NOT NULL AND dt IS NOT NULL
WINDOW week AS (PARTITION BY restaurant_id ORDER BY dt RANGE INTERVAL 6 DAYS PRECEDING)
