SELECT order_id, order_ts, dt FROM {{timed_orders}}
