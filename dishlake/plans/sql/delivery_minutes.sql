SELECT order_id, order_ts, delivered_ts, minutes AS delivery_mins FROM {{timed_orders}}
