-- The safety measures of the whole fleet.
SELECT * EXCLUDE (slice_dimension, slice_value)
FROM ${metric_safety}
WHERE slice_dimension = 'overall'
