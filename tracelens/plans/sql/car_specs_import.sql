-- The car specifications unchanged.
SELECT * FROM car_specs
