WITH old AS (
    SELECT order_ts::DATE AS dt, restaurant_id, city,
           count(*) AS orders, sum(order_value) AS gmv, count(*) FILTER (late_delivery = 1) AS late
    FROM food_orders WHERE status = 'DELIVERED' GROUP BY ALL
), new AS (
    SELECT order_ts::DATE AS dt, restaurant_id, city,
           count(*) AS orders, sum(order_value) AS gmv, count(*) FILTER (late_delivery = 1) AS late
    FROM {{corrected_orders}} WHERE status = 'DELIVERED' GROUP BY ALL
)
SELECT coalesce(old.dt, new.dt) AS dt,
       coalesce(old.restaurant_id, new.restaurant_id) AS restaurant_id,
       coalesce(old.city, new.city) AS city,
       coalesce(old.orders, 0) AS orders_before, coalesce(new.orders, 0) AS orders_after,
       old.gmv::DOUBLE AS gmv_before, new.gmv::DOUBLE AS gmv_after,
       coalesce(old.late, 0) AS late_before, coalesce(new.late, 0) AS late_after
FROM old FULL JOIN new
  ON old.dt IS NOT DISTINCT FROM new.dt
 AND old.restaurant_id IS NOT DISTINCT FROM new.restaurant_id
 AND old.city IS NOT DISTINCT FROM new.city
WHERE orders_before <> orders_after OR late_before <> late_after OR old.gmv IS DISTINCT FROM new.gmv
