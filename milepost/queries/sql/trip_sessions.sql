-- One row per trip.
SELECT vehicle_id, trip_number, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS event_count,
       sum(trip_miles) AS miles,
       sum(if(autopilot_engaged, trip_miles, 0)) AS autopilot_miles,
       count(*) FILTER (disengagement) AS disengagement_count,
       count(*) FILTER (hard_brake) AS hard_brake_count
FROM ${trip_events}
GROUP BY ALL
