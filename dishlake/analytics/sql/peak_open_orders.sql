WITH trips AS (
    SELECT city, dt, order_ts, delivered_ts FROM {{deliveries}} WHERE delivered_ts > order_ts
), steps AS (
    SELECT *, sum(step) OVER (PARTITION BY city ORDER BY moment) AS open
    FROM (SELECT city, dt, order_ts AS moment, 1 AS step FROM trips
          UNION ALL
          SELECT city, dt, delivered_ts, -1 FROM trips)
)
SELECT city, dt, count(*) AS orders_started, max(open)::BIGINT AS peak_open,
       first(moment ORDER BY open DESC, moment) AS peak_ts
FROM steps
WHERE step = 1
GROUP BY city, dt
