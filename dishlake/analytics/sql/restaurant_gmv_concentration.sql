WITH sales AS (
    SELECT restaurant_id, coalesce(sum(order_value), 0) AS money
    FROM {{deliveries}} WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
)
SELECT restaurant_id, money::DOUBLE AS gmv,
       row_number() OVER downwards AS place,
       (sum(money) OVER downwards)::DOUBLE AS cumulative_gmv,
       cumulative_gmv / nullif(sum(money) OVER (), 0)::DOUBLE AS cumulative_share
FROM sales
WINDOW downwards AS (ORDER BY money DESC, restaurant_id)
