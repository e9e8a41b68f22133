SELECT dt, restaurant_id, restaurant_name, cuisine, city, gmv, gmv_rounded
FROM {{daily_restaurant_metrics}}
