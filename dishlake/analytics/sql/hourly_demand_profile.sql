SELECT city, isodow(order_ts)::INT AS day_of_week, hour(order_ts)::INT AS hour_of_day,
       count(*) AS orders_placed,
       count(*) FILTER (status = 'DELIVERED') AS orders_delivered,
       orders_delivered / orders_placed AS delivered_share,
       (sum(order_value) FILTER (status = 'DELIVERED'))::DOUBLE AS gmv,
       avg(late::INT) FILTER (status = 'DELIVERED') AS late_rate
FROM {{timed_orders}}
WHERE order_ts IS NOT NULL
GROUP BY 1, 2, 3
