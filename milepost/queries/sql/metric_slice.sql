-- The autopilot slice of the metric.
FROM ${metric_safety} WHERE slice_dimension = 'mode' AND slice_value = 'autopilot'
