-- Each vehicle's totals over the fact.
SELECT vehicle_id, count(*) AS event_count, max(ts) AS last_ts,
       sum(miles_segment) AS total_miles,
       sum(autopilot_segment) AS autopilot_miles,
       count(*) FILTER (disengagement) AS disengagement_count
FROM ${drive_events}
GROUP BY vehicle_id
