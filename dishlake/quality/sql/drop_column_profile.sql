WITH frequencies AS (
    SELECT drop_date, column_name, value, count(*) AS n
    FROM (SELECT drop_date, COLUMNS(* EXCLUDE (drop_date))::VARCHAR FROM food_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        order_id, restaurant_id, city, status, order_ts, delivered_ts, order_value, late_delivery))
    GROUP BY ALL
)
SELECT drop_date, column_name,
       sum(n)::BIGINT AS row_count,
       coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       null_count / row_count AS null_rate
FROM frequencies
GROUP BY drop_date, column_name
