-- The events that arrived within an hour.
SELECT * FROM order_status_events WHERE event_ts >= received_ts - INTERVAL 60 MINUTES
