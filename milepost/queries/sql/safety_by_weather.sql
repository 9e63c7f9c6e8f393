-- The safety measures per weather condition.
SELECT slice_value AS weather, * EXCLUDE (slice_dimension, slice_value)
FROM ${metric_safety}
WHERE slice_dimension = 'weather'
