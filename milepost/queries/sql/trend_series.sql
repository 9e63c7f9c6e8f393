-- The two lines of the trend chart.
SELECT hour,
       unnest([rate, 0]) AS rate,
       unnest(['autopilot', 'manual baseline (0 by definition)']) AS series
FROM ${hourly_trend}
