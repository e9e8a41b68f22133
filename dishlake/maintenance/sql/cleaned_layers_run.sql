WITH winners AS (
    SELECT * FROM order_corrections
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY corrected_ts DESC, correction_id DESC) = 1
), corrected AS (
    SELECT order_id, restaurant_id, city, status, order_ts, delivered_ts, order_value, late_delivery
    FROM {{orders_dedup}} ANTI JOIN winners USING (order_id)
    UNION ALL
    SELECT order_id, restaurant_id, city, status, order_ts, delivered_ts, order_value, late_delivery
    FROM winners WHERE op <> 'DELETE'
), passing AS (
    SELECT *, nfc_normalize(lower(regexp_replace(trim(city, ' '), ' +', ' ', 'g'))) AS folded,
           count(*) OVER (PARTITION BY city) AS spelled_so
    FROM corrected
    WHERE restaurant_id IN (SELECT restaurant_id FROM restaurants
                            UNION SELECT restaurant_id FROM restaurant_changes)
      AND order_ts IS NOT NULL
      AND coalesce(delivered_ts >= order_ts, status IS DISTINCT FROM 'DELIVERED')
      AND order_value >= 0 AND late_delivery IN (0, 1)
), respelled AS (
    SELECT * REPLACE (CASE WHEN folded <> ''
                           THEN first(city) OVER (PARTITION BY folded ORDER BY spelled_so DESC, city)
                      END AS city)
    FROM passing
), silver AS (
    SELECT o.*,
           CASE WHEN op IS NULL THEN l.name WHEN op <> 'DELETE' THEN c.name END AS restaurant_name,
           CASE WHEN op IS NULL THEN l.cuisine WHEN op <> 'DELETE' THEN c.cuisine END AS cuisine
    FROM respelled o
    LEFT JOIN {{listed_restaurants}} l ON l.restaurant_id = o.restaurant_id
    LEFT JOIN restaurant_changes c ON c.restaurant_id = o.restaurant_id AND changed_ts <= order_ts
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_ts DESC, change_id DESC) = 1
)
SELECT order_ts::DATE AS dt, restaurant_id, restaurant_name, cuisine, city,
       count(*) AS orders_delivered,
       sum(order_value::DECIMAL(18, 2))::DOUBLE AS gmv,
       avg(epoch(date_trunc('second', delivered_ts) - date_trunc('second', order_ts))) / 60
           AS avg_delivery_mins,
       count(*) FILTER (late_delivery = 1) AS late_count,
       late_count / orders_delivered AS late_rate
FROM silver
WHERE status = 'DELIVERED'
GROUP BY 1, 2, 3, 4, 5
