SELECT dt, city, sum(gmv)::DOUBLE AS total_gmv, sum(orders_delivered)::BIGINT AS total_orders
FROM {{gold_rows}}
GROUP BY dt, city
ORDER BY dt, total_gmv DESC, city
