WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant_id, city ORDER BY epoch_us(order_ts)
                             RANGE BETWEEN 1800000000 PRECEDING AND 1 PRECEDING) AS recent_orders
    FROM {{timed_orders}}
    WHERE restaurant_id IS NOT NULL AND city IS NOT NULL AND order_ts IS NOT NULL
)
SELECT recent_orders, count(*) AS orders_delivered, avg(late::INT) AS late_rate,
       avg(seconds) / 60 AS avg_delivery_mins
FROM loads
WHERE status = 'DELIVERED'
GROUP BY recent_orders
