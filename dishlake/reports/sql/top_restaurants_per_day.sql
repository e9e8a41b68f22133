SELECT dt, name, city, gmv::DOUBLE AS gmv, rank() OVER (PARTITION BY dt ORDER BY gmv DESC) AS rank
FROM {{gold_rows}}
QUALIFY rank <= 5
ORDER BY dt, rank, name, city
