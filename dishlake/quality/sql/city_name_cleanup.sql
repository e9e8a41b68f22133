WITH spellings AS (
    SELECT city, count(*) AS order_rows,
           nfc_normalize(lower(regexp_replace(trim(city, ' '), ' +', ' ', 'g'))) AS folded
    FROM food_orders
    WHERE trim(city, ' ') <> ''
    GROUP BY city
)
SELECT city,
       first(city) OVER (PARTITION BY folded ORDER BY order_rows DESC, city) AS standard_city,
       order_rows,
       (sum(order_rows) OVER (PARTITION BY folded))::BIGINT AS city_rows
FROM spellings
