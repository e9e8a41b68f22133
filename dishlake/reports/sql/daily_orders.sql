SELECT dt, count(*) AS total_orders FROM {{listed_deliveries}} GROUP BY dt
