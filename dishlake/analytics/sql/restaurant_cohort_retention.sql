WITH activity AS (
    SELECT restaurant_id, date_trunc('week', dt)::DATE AS week,
           min(week) OVER (PARTITION BY restaurant_id) AS cohort_week
    FROM {{deliveries}} WHERE restaurant_id IS NOT NULL AND dt IS NOT NULL
), sizes AS (
    SELECT cohort_week, count(DISTINCT restaurant_id) AS cohort_size FROM activity GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT restaurant_id) AS active_restaurants, cohort_size,
       active_restaurants / cohort_size AS retention
FROM activity JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
