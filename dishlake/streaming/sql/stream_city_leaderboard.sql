SELECT dt, city, restaurant_id, sum(order_value)::DOUBLE AS gmv,
       rank() OVER (PARTITION BY dt, city ORDER BY sum(order_value) DESC) AS rank
FROM {{deliveries}}
WHERE restaurant_id IS NOT NULL AND city IS NOT NULL AND dt IS NOT NULL AND order_value IS NOT NULL
GROUP BY dt, city, restaurant_id
QUALIFY rank <= 5
