-- Loading drop by drop must end where one run over all orders does.
SELECT * FROM {{unrounded_restaurant_metrics}}
