SELECT dt, restaurant_id, restaurant_name, cuisine, city, late_count, orders_delivered, late_rate
FROM {{daily_restaurant_metrics}}
