WITH segments AS (
    SELECT city, cuisine, day_of_week, hour_of_day,
           grouping(city, cuisine, day_of_week, hour_of_day) AS unfixed,
           count(*) AS orders_delivered, count(*) FILTER (late) AS late_count,
           max(orders_delivered) OVER () AS all_orders, max(late_count) OVER () AS all_late
    FROM (SELECT *, isodow(order_ts)::INT AS day_of_week, hour(order_ts)::INT AS hour_of_day
          FROM {{listed_deliveries}})
    GROUP BY CUBE (city, cuisine, day_of_week, hour_of_day)
), hot AS (
    SELECT * FROM segments
    WHERE unfixed = 8 * (city IS NULL)::INT + 4 * (cuisine IS NULL)::INT
                    + 2 * (day_of_week IS NULL)::INT + (hour_of_day IS NULL)::INT
      AND orders_delivered >= 20 AND 1000 * orders_delivered >= all_orders AND late_count > 0
      AND 2 * late_count * all_orders >= 3 * orders_delivered * all_late
)
SELECT city, cuisine, day_of_week, hour_of_day, orders_delivered, late_count,
       (late_count / orders_delivered) / (all_late / all_orders) AS lift
FROM hot h
WHERE NOT EXISTS (
    SELECT 1 FROM hot s
    WHERE s.unfixed <> h.unfixed
      AND (s.city IS NULL OR s.city = h.city)
      AND (s.cuisine IS NULL OR s.cuisine = h.cuisine)
      AND (s.day_of_week IS NULL OR s.day_of_week = h.day_of_week)
      AND (s.hour_of_day IS NULL OR s.hour_of_day = h.hour_of_day))
