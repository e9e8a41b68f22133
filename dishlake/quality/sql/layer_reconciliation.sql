WITH copied AS (
    SELECT *, status IS NOT DISTINCT FROM 'DELIVERED' AS delivered,
           greatest(1, (SELECT count(*) FROM restaurants r WHERE r.restaurant_id = o.restaurant_id))
               AS copies
    FROM {{timed_orders}} o
)
SELECT dt,
       count(*) AS bronze_rows,
       sum(copies - 1)::BIGINT AS added_rows,
       sum(copies)::BIGINT AS silver_rows,
       coalesce(sum(copies) FILTER (NOT delivered), 0)::BIGINT AS undelivered_rows,
       coalesce(sum(copies) FILTER (delivered), 0)::BIGINT AS gold_orders,
       (sum(order_value) FILTER (delivered))::DOUBLE AS bronze_gmv,
       (sum(order_value * copies) FILTER (delivered))::DOUBLE AS gold_gmv
FROM copied
GROUP BY dt
