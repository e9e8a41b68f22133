SELECT city, sum(gmv)::DOUBLE AS total_gmv
FROM {{gold_rows}}
GROUP BY city
ORDER BY total_gmv DESC, city
