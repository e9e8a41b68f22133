SELECT order_id, o.restaurant_id, o.city, status, order_ts, delivered_ts, order_value, late_delivery,
       order_ts::DATE AS dt, r.name AS restaurant_name, r.cuisine
FROM {{bronze_orders_load}} o LEFT JOIN {{bronze_restaurants_load}} r USING (restaurant_id)
