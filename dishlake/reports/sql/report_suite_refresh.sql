SELECT 'latest_metrics' AS report, count(*) AS row_count FROM {{latest_metrics}}
UNION ALL SELECT 'gmv_trend_by_city', count(*) FROM {{gmv_trend_by_city}}
UNION ALL SELECT 'top_restaurants_per_day', count(*) FROM {{top_restaurants_per_day}}
UNION ALL SELECT 'late_delivery_by_cuisine', count(*) FROM {{late_delivery_by_cuisine}}
UNION ALL SELECT 'city_performance', count(*) FROM {{city_performance}}
UNION ALL SELECT 'daily_performance', count(*) FROM {{daily_performance}}
UNION ALL SELECT 'gmv_by_city', count(*) FROM {{gmv_by_city}}
UNION ALL SELECT 'top_restaurants', count(*) FROM {{top_restaurants}}
UNION ALL SELECT 'avg_late_rate_by_cuisine', count(*) FROM {{avg_late_rate_by_cuisine}}
UNION ALL SELECT 'daily_orders', count(*) FROM {{daily_orders}}
