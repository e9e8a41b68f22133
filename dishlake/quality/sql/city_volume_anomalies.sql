WITH volumes AS (
    SELECT city, dt, count(*) AS n FROM {{deliveries}}
    WHERE city IS NOT NULL AND dt IS NOT NULL GROUP BY city, dt
), calendar AS (
    SELECT DISTINCT city, unnest(days)::DATE AS dt
    FROM (SELECT city, generate_series(min(dt) OVER (), max(dt) OVER (), INTERVAL 1 DAY) AS days
          FROM volumes)
), judged AS (
    SELECT city, dt, coalesce(n, 0) AS orders,
           median(coalesce(n, 0)) OVER earlier AS baseline, count(*) OVER earlier AS weeks
    FROM calendar LEFT JOIN volumes USING (city, dt)
    WINDOW earlier AS (PARTITION BY city, isodow(dt) ORDER BY dt ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT city, dt, orders, baseline,
       CASE WHEN baseline < 5 THEN 'too_small'
            WHEN orders >= 2 * baseline THEN 'surge'
            WHEN orders <= baseline / 2 THEN 'collapse'
            ELSE 'normal' END AS verdict
FROM judged
WHERE weeks = 4 AND (orders > 0 OR baseline > 0)
