SELECT grouping(month_start, city, cuisine)::INT AS rolled_up, month_start, city, cuisine,
       count(DISTINCT restaurant_id) AS active_restaurants,
       count(*) AS total_orders,
       sum(order_value)::DOUBLE AS gmv,
       avg(late::INT) AS late_rate
FROM (SELECT *, date_trunc('month', dt)::DATE AS month_start FROM {{listed_deliveries}})
GROUP BY CUBE (month_start, city, cuisine)
HAVING count(*) > 0
