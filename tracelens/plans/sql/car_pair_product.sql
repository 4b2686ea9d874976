-- Every ordered pair of cars with the mileage difference.
SELECT l.model AS left_model, r.model AS right_model, l.mpg - r.mpg AS mpg_diff
FROM car_specs l CROSS JOIN car_specs r
