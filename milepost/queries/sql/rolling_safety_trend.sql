-- The intervention rate over the 24 clock hours that end with each active hour.
WITH hours AS (
    SELECT weather, ts_hour, sum(miles_segment) AS miles, count(*) FILTER (disengagement) AS flags
    FROM ${drive_events}
    WHERE autopilot_engaged
    GROUP BY ALL
)
SELECT own.weather, own.ts_hour AS hour,
       count(*) AS active_hours,
       sum(covered.miles) AS autopilot_miles,
       sum(covered.flags)::BIGINT AS disengagements,
       if(autopilot_miles <= 0, 0, 1000 * disengagements / nullif(autopilot_miles, 0)) AS rate
FROM hours own
JOIN hours covered
  ON covered.weather = own.weather
 AND covered.ts_hour BETWEEN own.ts_hour - INTERVAL 23 HOUR AND own.ts_hour
GROUP BY own.weather, own.ts_hour
