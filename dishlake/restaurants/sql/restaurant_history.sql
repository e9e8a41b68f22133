WITH states AS (
    SELECT restaurant_id, NULL::TIMESTAMP AS valid_from, [name, cuisine] AS state
    FROM {{listed_restaurants}}
    UNION ALL
    SELECT restaurant_id, changed_ts, CASE WHEN op <> 'DELETE' THEN [name, cuisine] END
    FROM restaurant_changes
    QUALIFY row_number() OVER (PARTITION BY restaurant_id, changed_ts ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY restaurant_id ORDER BY valid_from NULLS FIRST)
)
SELECT restaurant_id, count(state) OVER in_time AS version, state[1] AS name, state[2] AS cuisine,
       valid_from, lead(valid_from) OVER in_time AS valid_to
FROM turns
WINDOW in_time AS (PARTITION BY restaurant_id ORDER BY valid_from NULLS FIRST)
QUALIFY state IS NOT NULL
