-- The two ratios per vehicle and weather.
SELECT vehicle_id, weather,
       miles / nullif(takeovers, 0) AS miles_per_disengagement,
       1000 * takeovers / nullif(miles, 0) AS intervention_rate_per_1k
FROM (
    SELECT vehicle_id, weather,
           sum(autopilot_segment) AS miles, count(*) FILTER (disengagement) AS takeovers
    FROM ${drive_events}
    GROUP BY ALL
)
