SELECT dt, city,
       count(DISTINCT restaurant_id) AS active_restaurants,
       count(*) AS total_orders,
       sum(order_value)::DOUBLE AS total_gmv,
       avg(minutes) AS avg_delivery_time
FROM {{listed_deliveries}}
GROUP BY dt, city
