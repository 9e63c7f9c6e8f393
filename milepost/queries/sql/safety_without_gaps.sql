-- The metric with the miles behind pauses of more than five minutes set apart.
SELECT slice_dimension, slice_value,
       sum(miles_segment) AS total_miles,
       sum(autopilot_segment) AS total_autopilot_miles,
       count(*) FILTER (disengagement) AS disengagement_count,
       count(ts) AS event_count,
       if(disengagement_count = 0, NULL, total_autopilot_miles / disengagement_count)
           AS miles_per_disengagement,
       if(total_autopilot_miles = 0, NULL, 1000 * disengagement_count / total_autopilot_miles)
           AS intervention_rate_per_1k,
       sum(parked_miles) AS gap_miles
FROM (
    SELECT * REPLACE (
               if(gap_seconds > 300, 0, miles_segment) AS miles_segment,
               if(gap_seconds > 300, 0, autopilot_segment) AS autopilot_segment
           ),
           CASE WHEN gap_seconds > 300 THEN e.miles_segment WHEN ts IS NOT NULL THEN 0 END
               AS parked_miles
    FROM ${sliced_events} e
)
GROUP BY slice_dimension, slice_value
