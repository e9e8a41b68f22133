SELECT * FROM {{daily_restaurant_metrics}}
