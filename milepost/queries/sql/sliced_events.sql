-- Each fact row once for every slice of the metric that it belongs to.
SELECT *,
       unnest(['overall', 'mode', 'weather', 'time_of_day']) AS slice_dimension,
       unnest(['all', mode, weather, time_of_day]) AS slice_value
FROM ${drive_events}
UNION ALL BY NAME
-- This row has no time and counts for nothing, but the overall slice exists even without events.
SELECT 'overall' AS slice_dimension, 'all' AS slice_value
