-- The events that reach the fact, with their natural keys and slice labels.
SELECT *,
       if(autopilot_engaged, miles_segment, 0) AS autopilot_segment,
       if(autopilot_engaged, 'autopilot', 'manual') AS mode,
       ['night', 'morning', 'afternoon', 'evening'][hour(ts) // 6 + 1] AS time_of_day
FROM ${tracks}
WHERE weather IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
