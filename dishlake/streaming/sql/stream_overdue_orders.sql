WITH counted AS (SELECT * FROM {{counted_events}})
SELECT order_id,
       min(event_ts) FILTER (status = 'PLACED') AS placed_ts,
       placed_ts + INTERVAL 30 MINUTES AS due_ts
FROM counted
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING due_ts < (SELECT max(event_ts) FROM counted)
   AND (min(event_ts) FILTER (status IN ('DELIVERED', 'CANCELLED', 'FAILED')) <= due_ts) IS NOT TRUE
