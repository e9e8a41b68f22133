SELECT dt, restaurant_id, name AS restaurant_name, cuisine, city,
       count(*) AS orders_delivered,
       sum(order_value)::DOUBLE AS gmv,
       avg(minutes) AS avg_delivery_mins,
       count(*) FILTER (late) AS late_count,
       late_count / orders_delivered AS late_rate
FROM {{listed_deliveries}}
WHERE drop_date = (SELECT max(drop_date) FROM food_orders)
GROUP BY dt, restaurant_id, name, cuisine, city
