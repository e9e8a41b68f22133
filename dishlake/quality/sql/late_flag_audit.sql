SELECT restaurant_id,
       count(*) FILTER (late AND minutes > 30) AS both_late,
       count(*) FILTER (late AND minutes <= 30) AS flag_only,
       count(*) FILTER (NOT late AND minutes > 30) AS clock_only,
       count(*) FILTER (NOT late AND minutes <= 30) AS on_time,
       count(*) - count(minutes) AS untimed,
       (both_late + on_time) / nullif(count(minutes), 0) AS agreement
FROM {{deliveries}}
GROUP BY restaurant_id
