-- levenshtein() counts bytes here, so the edits are tried position by position instead.
WITH names AS (
    SELECT city, name, count(DISTINCT restaurant_id) AS listings
    FROM {{folded_restaurants}} GROUP BY city, name
)
SELECT city, a.name AS name_a, b.name AS name_b, a.listings AS listings_a, b.listings AS listings_b
FROM names a JOIN names b USING (city)
WHERE a.name < b.name
  AND abs(length(a.name) - length(b.name)) <= 1
  AND list_bool_or([
      a.name[:i] = b.name[:i] AND (a.name[i + 2:] = b.name[i + 2:]
                                   OR a.name[i + 1:] = b.name[i + 2:]
                                   OR a.name[i + 2:] = b.name[i + 1:])
      FOR i IN range(length(a.name) + 1)])
