-- The list with its text folded, and null where nothing is left.
SELECT restaurant_id,
       nullif(lower(regexp_replace(trim(COLUMNS(* EXCLUDE restaurant_id), ' '), ' +', ' ', 'g')), '')
FROM restaurants
WHERE restaurant_id IS NOT NULL
