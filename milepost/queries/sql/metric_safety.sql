-- The safety measures overall and by mode, weather and time of day.
SELECT slice_dimension, slice_value,
       sum(miles_segment) AS total_miles,
       sum(autopilot_segment) AS total_autopilot_miles,
       count(*) FILTER (disengagement) AS disengagement_count,
       count(ts) AS event_count,
       if(disengagement_count = 0, NULL, total_autopilot_miles / disengagement_count)
           AS miles_per_disengagement,
       if(total_autopilot_miles = 0, NULL, 1000 * disengagement_count / total_autopilot_miles)
           AS intervention_rate_per_1k
FROM ${sliced_events}
GROUP BY slice_dimension, slice_value
