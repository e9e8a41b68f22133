SELECT dt, restaurant_id, name AS restaurant_name, cuisine, city, orders_delivered,
       gmv::DOUBLE AS gmv, avg_delivery_mins, late_count, late_rate,
       round(gmv, 2)::DOUBLE AS gmv_rounded
FROM {{gold_rows}}
