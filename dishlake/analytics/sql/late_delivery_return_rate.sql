WITH placed AS (
    SELECT customer_id, min(order_ts) AS order_ts,
           bool_or(coalesce(late_delivery = 1, false)) FILTER (status = 'DELIVERED') AS was_late
    FROM food_orders o WHERE customer_id IS NOT NULL AND o.order_ts IS NOT NULL
    GROUP BY customer_id, order_id, CASE WHEN order_id IS NULL THEN o.order_ts END
)
SELECT date_trunc('week', order_ts)::DATE AS week_start, was_late,
       count(*) AS deliveries, count(*) FILTER (returned) AS "returns", avg(returned::INT) AS return_rate
FROM (SELECT *, EXISTS (SELECT 1 FROM placed n
                        WHERE n.customer_id = p.customer_id AND n.order_ts > p.order_ts
                          AND n.order_ts <= p.order_ts + INTERVAL 7 DAYS) AS returned
      FROM placed p)
WHERE was_late IS NOT NULL AND order_ts + INTERVAL 7 DAYS <= (SELECT max(order_ts) FROM placed)
GROUP BY 1, 2
