-- Each listed id with its least name, then cuisine.
SELECT restaurant_id, name, cuisine
FROM restaurants
WHERE restaurant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY name, cuisine) = 1
