-- Deliveries once per matching row of the restaurant list, or once if none matches.
SELECT d.*, r.name, r.cuisine
FROM {{deliveries}} d LEFT JOIN restaurants r USING (restaurant_id)
