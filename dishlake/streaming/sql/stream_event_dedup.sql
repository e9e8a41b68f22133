SELECT DISTINCT * EXCLUDE (received_ts), event_ts::DATE AS dt FROM order_status_events
