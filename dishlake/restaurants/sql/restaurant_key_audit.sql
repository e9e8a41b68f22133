WITH ordered AS (
    SELECT restaurant_id, count(*) AS order_rows,
           coalesce(sum(order_value) FILTER (status = 'DELIVERED'), 0) AS money
    FROM food_orders GROUP BY restaurant_id
), listed AS (
    SELECT restaurant_id, count(*) AS matches, count(DISTINCT [name, cuisine]) AS variants
    FROM restaurants GROUP BY restaurant_id
)
SELECT restaurant_id,
       CASE WHEN restaurant_id IS NULL THEN 'null_id'
            WHEN matches IS NULL THEN 'unlisted'
            ELSE 'repeated' END AS issue,
       coalesce(matches, 0) AS list_rows,
       coalesce(variants, 0) AS list_variants,
       order_rows,
       money::DOUBLE AS gmv,
       (money * coalesce(matches - 1, 0))::DOUBLE AS excess_gmv
FROM ordered LEFT JOIN listed USING (restaurant_id)
WHERE list_rows <> 1
