SELECT * EXCLUDE (gmv_rounded) FROM {{daily_restaurant_metrics}}
