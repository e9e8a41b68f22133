SELECT dt, restaurant_id, name AS restaurant_name, cuisine, city,
       count(*) AS orders_delivered,
       sum(order_value)::DOUBLE AS gmv,
       avg(minutes) AS avg_delivery_mins,
       count(*) FILTER (CASE WHEN dt > newest - 7 THEN minutes > 30 ELSE late END) AS late_count,
       late_count / orders_delivered AS late_rate
FROM (SELECT *, max(dt) OVER () AS newest FROM {{listed_deliveries}})
GROUP BY dt, restaurant_id, name, cuisine, city
