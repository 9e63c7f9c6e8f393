-- The safety measures per part of the day.
SELECT slice_value AS time_of_day, * EXCLUDE (slice_dimension, slice_value)
FROM ${metric_safety}
WHERE slice_dimension = 'time_of_day'
