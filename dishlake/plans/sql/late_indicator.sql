SELECT order_id, late_delivery, late::INT AS is_late FROM {{timed_orders}}
