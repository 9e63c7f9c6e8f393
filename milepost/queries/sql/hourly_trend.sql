-- Interventions per 1,000 autopilot miles, by hour.
SELECT ts_hour AS hour,
       sum(miles_segment) AS autopilot_miles,
       count(*) FILTER (disengagement) AS disengagements,
       if(autopilot_miles <= 0, 0, 1000 * disengagements / nullif(autopilot_miles, 0)) AS rate
FROM ${drive_events}
WHERE autopilot_engaged
GROUP BY ts_hour
