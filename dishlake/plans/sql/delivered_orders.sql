SELECT * REPLACE (order_value::DOUBLE AS order_value) FROM food_orders WHERE status = 'DELIVERED'
