SELECT order_id,
       last(status ORDER BY event_ts, event_id, status) AS status,
       max(event_ts) AS status_ts,
       min(event_ts) FILTER (status = 'PLACED') AS placed_ts,
       min(event_ts) FILTER (status = 'DELIVERED') AS delivered_ts,
       epoch(date_trunc('second', delivered_ts) - date_trunc('second', placed_ts)) / 60 AS delivery_mins
FROM order_status_events
WHERE order_id IS NOT NULL AND status IS NOT NULL AND event_ts IS NOT NULL
GROUP BY order_id
