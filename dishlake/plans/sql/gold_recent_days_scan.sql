SELECT * FROM {{unrounded_restaurant_metrics}} QUALIFY dt > max(dt) OVER () - 7
