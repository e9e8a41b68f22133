WITH late AS (
    SELECT restaurant_id, delivered_ts, order_value,
           delivered_ts > lag(delivered_ts) OVER (PARTITION BY restaurant_id ORDER BY delivered_ts)
               + INTERVAL 30 MINUTES AS breaks
    FROM {{deliveries}}
    WHERE late AND restaurant_id IS NOT NULL AND delivered_ts IS NOT NULL
)
SELECT restaurant_id, min(delivered_ts) AS first_ts, max(delivered_ts) AS last_ts,
       count(*) AS late_orders, sum(order_value)::DOUBLE AS gmv
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY restaurant_id ORDER BY delivered_ts) AS run
      FROM late)
GROUP BY restaurant_id, run
HAVING count(*) >= 2
