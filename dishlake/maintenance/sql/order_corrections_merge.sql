SELECT o.* EXCLUDE (corrected) REPLACE (order_value::DOUBLE AS order_value),
       order_ts::DATE AS dt, r.name AS restaurant_name, r.cuisine, corrected
FROM {{corrected_orders}} o LEFT JOIN restaurants r USING (restaurant_id)
