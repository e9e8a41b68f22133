WITH winners AS (
    SELECT * FROM restaurant_changes
    QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY changed_ts DESC, change_id DESC) = 1
)
SELECT restaurant_id, name, cuisine, changed_ts FROM winners WHERE op <> 'DELETE'
UNION ALL
SELECT *, NULL FROM {{listed_restaurants}} ANTI JOIN winners USING (restaurant_id)
