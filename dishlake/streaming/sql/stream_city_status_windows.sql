SELECT time_bucket(INTERVAL 15 MINUTES, event_ts) - to_minutes(back) AS window_start, city,
       count(DISTINCT event_id) FILTER (status = 'PLACED') AS placed,
       count(DISTINCT event_id) FILTER (status = 'DELIVERED') AS delivered,
       count(DISTINCT event_id) FILTER (status = 'CANCELLED') AS cancelled
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {{counted_events}})
WHERE status IN ('PLACED', 'DELIVERED', 'CANCELLED')
GROUP BY 1, 2
