SELECT dt, (drop_date - dt)::INT AS lag_days,
       count(*) AS row_count,
       (sum(count(*)) OVER (PARTITION BY dt ORDER BY drop_date))::BIGINT AS arrived_rows,
       arrived_rows / sum(count(*)) OVER (PARTITION BY dt) AS arrived_share
FROM {{timed_orders}}
WHERE dt IS NOT NULL
GROUP BY dt, drop_date
