SELECT 'dt=' || coalesce(dt::VARCHAR, '__HIVE_DEFAULT_PARTITION__') AS folder, dt, count(*) AS row_count
FROM {{gold_rows}}
GROUP BY dt
