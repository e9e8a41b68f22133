SELECT restaurant_id, name, cuisine, city, orders_delivered, gmv::DOUBLE AS gmv,
       avg_delivery_mins, late_count, late_rate, dt
FROM {{gold_rows}}
