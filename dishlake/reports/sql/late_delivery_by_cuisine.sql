SELECT cuisine,
       count(*) FILTER (late) AS total_late_orders,
       count(*) AS total_delivered,
       floor(10000 * total_late_orders / total_delivered + 0.5) / 100 AS late_rate_pct
FROM {{listed_deliveries}}
GROUP BY cuisine
ORDER BY late_rate_pct DESC, cuisine
