-- The published gold table, with exact money.
SELECT dt, restaurant_id, name, cuisine, city,
       count(*) AS orders_delivered,
       sum(order_value) AS gmv,
       avg(seconds) / 60 AS avg_delivery_mins,
       count(*) FILTER (late) AS late_count,
       late_count / orders_delivered AS late_rate
FROM {{listed_deliveries}}
GROUP BY dt, restaurant_id, name, cuisine, city
