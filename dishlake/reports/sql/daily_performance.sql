SELECT dt,
       count(DISTINCT restaurant_id) AS restaurants_active,
       sum(orders_delivered)::BIGINT AS total_orders,
       sum(gmv)::DOUBLE AS total_revenue,
       round(avg(avg_delivery_mins)::DECIMAL(28, 9), 1)::DOUBLE AS avg_delivery_minutes,
       round((100 * avg(late_rate))::DECIMAL(28, 9), 1)::DOUBLE AS avg_late_rate_pct
FROM {{gold_rows}}
GROUP BY dt
ORDER BY dt DESC
