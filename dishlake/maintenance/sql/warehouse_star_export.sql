WITH members AS (
    SELECT *, row_number() OVER (ORDER BY restaurant_id) AS member FROM {{listed_restaurants}}
)
SELECT dt, coalesce(member, 0) AS restaurant_key, city, m.restaurant_id, name, cuisine,
       count(*) AS orders_delivered,
       sum(order_value)::DOUBLE AS gmv,
       count(*) FILTER (late) AS late_count
FROM {{deliveries}} d LEFT JOIN members m ON d.restaurant_id = m.restaurant_id
GROUP BY ALL
