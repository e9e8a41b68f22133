SELECT order_id, o.restaurant_id, order_ts,
       CASE WHEN op IS NULL THEN l.name WHEN op <> 'DELETE' THEN c.name END AS restaurant_name,
       CASE WHEN op IS NULL THEN l.cuisine WHEN op <> 'DELETE' THEN c.cuisine END AS cuisine,
       CASE WHEN op = 'DELETE' THEN 'deleted'
            WHEN op IS NOT NULL THEN 'change'
            WHEN l.restaurant_id IS NOT NULL THEN 'list'
            ELSE 'unknown' END AS source
FROM (SELECT *, row_number() OVER () AS order_row FROM food_orders) o
LEFT JOIN {{listed_restaurants}} l ON l.restaurant_id = o.restaurant_id
LEFT JOIN restaurant_changes c ON c.restaurant_id = o.restaurant_id AND changed_ts <= order_ts
QUALIFY row_number() OVER (PARTITION BY order_row ORDER BY changed_ts DESC, change_id DESC) = 1
