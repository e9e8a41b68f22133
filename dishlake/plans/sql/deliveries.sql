-- The orders that count towards the metrics.
SELECT * FROM {{timed_orders}} WHERE status = 'DELIVERED'
