-- The safety measures per driving mode.
SELECT slice_value AS mode, * EXCLUDE (slice_dimension, slice_value)
FROM ${metric_safety}
WHERE slice_dimension = 'mode'
