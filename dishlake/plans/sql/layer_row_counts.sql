SELECT 'orders' AS layer, count(*) AS row_count FROM food_orders
UNION ALL SELECT 'restaurants', count(*) FROM restaurants
UNION ALL SELECT 'silver', count(*) FROM {{orders_enriched}}
UNION ALL SELECT 'gold', count(*) FROM {{gold_rows}}
