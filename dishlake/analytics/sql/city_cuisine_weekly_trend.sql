WITH weekly AS (
    SELECT date_trunc('week', dt)::DATE AS week_start, city, cuisine,
           count(*) AS total_orders, sum(order_value) AS money
    FROM {{listed_deliveries}} WHERE dt IS NOT NULL GROUP BY ALL
)
SELECT w.week_start, w.city, w.cuisine, w.total_orders, w.money::DOUBLE AS gmv,
       w.money::DOUBLE / nullif(sum(w.money) OVER (PARTITION BY w.week_start, w.city), 0)::DOUBLE
           AS city_share,
       p.money::DOUBLE AS previous_gmv,
       (w.money - p.money)::DOUBLE / nullif(p.money, 0)::DOUBLE AS growth
FROM weekly w LEFT JOIN weekly p
  ON p.week_start = w.week_start - 7
 AND p.city IS NOT DISTINCT FROM w.city
 AND p.cuisine IS NOT DISTINCT FROM w.cuisine
