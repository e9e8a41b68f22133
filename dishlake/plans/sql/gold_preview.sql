SELECT * FROM {{daily_restaurant_metrics}}
ORDER BY dt, restaurant_id, restaurant_name, cuisine, city
LIMIT 5
