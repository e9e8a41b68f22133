WITH RECURSIVE folded AS (
    SELECT * FROM {{folded_restaurants}}
), links AS (
    SELECT a.restaurant_id AS one, b.restaurant_id AS other FROM folded a JOIN folded b USING (licence_no)
    UNION
    SELECT a.restaurant_id, b.restaurant_id FROM folded a JOIN folded b USING (city, address)
), reach AS (
    SELECT restaurant_id, restaurant_id AS reached FROM folded
    UNION
    SELECT restaurant_id, other FROM reach JOIN links ON reached = one
), sales AS (
    SELECT restaurant_id, sum(order_value) AS gmv FROM {{deliveries}} GROUP BY restaurant_id
)
SELECT restaurant_id, group_id,
       count(*) OVER business AS group_size,
       coalesce(sum(gmv) OVER business, 0)::DOUBLE AS group_gmv
FROM (SELECT restaurant_id, min(reached) AS group_id FROM reach GROUP BY restaurant_id)
LEFT JOIN sales USING (restaurant_id)
WINDOW business AS (PARTITION BY group_id)
