SELECT dt,
       CASE WHEN dt = max(dt) OVER () THEN 0 ELSE count(*) END AS rows_before,
       count(*) AS rows_after,
       sum(orders_delivered)::BIGINT AS total_orders
FROM {{gold_rows}}
GROUP BY dt
