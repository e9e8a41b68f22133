SELECT dt, name, city, gmv::DOUBLE AS gmv, late_rate
FROM {{gold_rows}}
ORDER BY dt DESC, restaurant_id, name, cuisine, city
LIMIT 10
