-- The orders once each one's last correction has been applied.
WITH winners AS (
    SELECT * FROM order_corrections
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY corrected_ts DESC, correction_id DESC) = 1
)
SELECT order_id, restaurant_id, city, status, order_ts, delivered_ts, order_value, late_delivery,
       false AS corrected
FROM food_orders ANTI JOIN winners USING (order_id)
UNION ALL
SELECT order_id, restaurant_id, city, status, order_ts, delivered_ts, order_value, late_delivery, true
FROM winners
WHERE op <> 'DELETE'
