SELECT restaurant_id, n AS timed_orders,
       sorted[(50 * n + 99) // 100] AS p50_mins,
       sorted[(90 * n + 99) // 100] AS p90_mins,
       sorted[(99 * n + 99) // 100] AS p99_mins,
       sorted[n] AS max_mins
FROM (SELECT restaurant_id, count(*) AS n, list(minutes ORDER BY minutes) AS sorted
      FROM {{deliveries}} WHERE minutes IS NOT NULL GROUP BY restaurant_id)
