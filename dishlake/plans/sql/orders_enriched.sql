SELECT o.* REPLACE (order_value::DOUBLE AS order_value),
       order_ts::DATE AS dt, r.name AS restaurant_name, r.cuisine
FROM food_orders o LEFT JOIN restaurants r USING (restaurant_id)
