SELECT order_ts::DATE AS dt, o.restaurant_id, r.name AS restaurant_name, r.cuisine, o.city,
       count(*) AS orders_delivered,
       sum(order_value)::DOUBLE AS gmv,
       avg(epoch(date_trunc('second', delivered_ts) - date_trunc('second', order_ts))) / 60
           AS avg_delivery_mins,
       count(*) FILTER (late_delivery = 1) AS late_count,
       late_count / orders_delivered AS late_rate,
       round(sum(order_value), 2)::DOUBLE AS gmv_rounded
FROM {{order_cells}} o LEFT JOIN {{bronze_restaurants_load}} r USING (restaurant_id)
WHERE status = 'DELIVERED'
GROUP BY 1, 2, 3, 4, 5
