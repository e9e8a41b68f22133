WITH feed AS (
    SELECT order_id, count(*) AS n, count(*) FILTER (status = 'DELIVERED') > 0 AS delivered
    FROM order_status_events GROUP BY order_id
), drops AS (
    SELECT order_id, count(*) AS n, count(*) FILTER (status = 'DELIVERED') > 0 AS delivered,
           bool_or(order_ts >= (SELECT min(received_ts) FROM order_status_events)) AS expected
    FROM food_orders GROUP BY order_id
)
SELECT order_id,
       CASE WHEN drops.n IS NULL THEN 'missing_in_drops'
            WHEN feed.n IS NULL THEN 'missing_in_feed'
            WHEN feed.delivered AND NOT drops.delivered THEN 'delivered_only_in_feed'
            WHEN drops.delivered AND NOT feed.delivered THEN 'delivered_only_in_drops'
       END AS issue,
       coalesce(feed.n, 0) AS feed_rows,
       coalesce(drops.n, 0) AS drop_rows
FROM feed FULL JOIN drops USING (order_id)
WHERE order_id IS NOT NULL AND (feed.n > 0 OR expected) AND issue IS NOT NULL
