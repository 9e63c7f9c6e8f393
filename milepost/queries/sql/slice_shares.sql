-- Each slice's share of a delivery's events, and the share of its own that are disengagements.
SELECT slice_dimension, slice_value,
       count(*) AS events,
       count(*) / ${write_table} AS share,
       avg((disengagement IS TRUE)::INT) AS rate
FROM (
    SELECT disengagement,
           unnest(['overall', 'mode', 'weather', 'time_of_day']) AS slice_dimension,
           unnest([
               'all',
               if(autopilot_engaged, 'autopilot', 'manual'),
               weather,
               coalesce(['night', 'morning', 'afternoon'][hour(ts) // 6 + 1], 'evening')
           ]) AS slice_value
    FROM ${dedup_events}
)
GROUP BY slice_dimension, slice_value
