SELECT dt, restaurant_id, name AS restaurant_name, cuisine, city, gmv::DOUBLE AS gmv,
       rank() OVER (PARTITION BY dt ORDER BY gmv DESC) AS rank
FROM {{gold_rows}}
