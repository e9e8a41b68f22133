SELECT name, sum(gmv)::DOUBLE AS total_gmv
FROM {{gold_rows}}
GROUP BY name
ORDER BY sum(gmv) DESC, name
LIMIT 10
