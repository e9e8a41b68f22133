WITH dated AS (SELECT restaurant_id, dt FROM {{deliveries}} WHERE dt IS NOT NULL)
SELECT restaurant_id, name, max(dt) AS last_dt,
       ((SELECT max(dt) FROM dated) - max(dt))::INT AS idle_days, count(dt) AS past_orders
FROM (SELECT restaurant_id, min(name) AS name FROM restaurants GROUP BY restaurant_id)
LEFT JOIN dated USING (restaurant_id)
WHERE restaurant_id IS NOT NULL
GROUP BY restaurant_id, name
HAVING max(dt) IS NULL OR max(dt) <= (SELECT max(dt) FROM dated) - 14
