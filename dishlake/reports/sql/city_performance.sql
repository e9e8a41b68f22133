SELECT city,
       count(DISTINCT restaurant_id) AS active_restaurants,
       sum(orders_delivered)::BIGINT AS total_orders,
       sum(gmv)::DOUBLE AS total_revenue,
       round(avg(avg_delivery_mins)::DECIMAL(28, 9), 1)::DOUBLE AS avg_delivery_time,
       round((100 * avg(late_rate))::DECIMAL(28, 9), 1)::DOUBLE AS avg_late_rate_pct
FROM {{gold_rows}}
GROUP BY city
ORDER BY total_revenue DESC, city
