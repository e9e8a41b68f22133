-- Every order with its day, its delivery time and whether its flag says late.
SELECT *,
       order_ts::DATE AS dt,
       epoch(date_trunc('second', delivered_ts) - date_trunc('second', order_ts)) AS seconds,
       seconds / 60 AS minutes,
       coalesce(late_delivery = 1, false) AS late
FROM food_orders
