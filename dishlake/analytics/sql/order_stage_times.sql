WITH firsts AS (
    SELECT order_id, list_position(['PLACED', 'ACCEPTED', 'PICKED_UP', 'DELIVERED'], status) AS step,
           date_trunc('second', min(event_ts)) AS reached,
           min(min(city)) OVER (PARTITION BY order_id) AS order_city
    FROM order_status_events
    GROUP BY order_id, status
)
SELECT a.order_city AS city, ['accept', 'prepare', 'ride'][a.step] AS stage,
       count(*) AS orders, avg(epoch(b.reached - a.reached)) / 60 AS avg_mins
FROM firsts a JOIN firsts b ON b.order_id = a.order_id AND b.step = a.step + 1
WHERE b.reached >= a.reached
GROUP BY 1, 2
