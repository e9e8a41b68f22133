WITH bad_days AS (
    SELECT restaurant_id, dt, count(*) AS orders, count(*) FILTER (late) AS late_orders,
           lag(dt) OVER (PARTITION BY restaurant_id ORDER BY dt) IS DISTINCT FROM dt - 1 AS starts
    FROM {{deliveries}}
    WHERE restaurant_id IS NOT NULL AND dt IS NOT NULL
    GROUP BY restaurant_id, dt
    HAVING 4 * late_orders >= orders
)
SELECT restaurant_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*)::INT AS streak_days,
       sum(orders)::BIGINT AS orders_delivered, sum(late_orders)::BIGINT AS late_count
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY restaurant_id ORDER BY dt) AS streak FROM bad_days)
GROUP BY restaurant_id, streak
HAVING count(*) >= 3
