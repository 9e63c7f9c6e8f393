-- Event ids that arrived more than once.
SELECT event_id,
       count(*) AS copies,
       count(DISTINCT row(vehicle_id, ts, speed_mph, accel, lat, lon,
                          autopilot_engaged, disengagement, hard_brake, weather)) AS versions,
       min(ts) AS first_ts,
       max(ts) AS last_ts,
       count(DISTINCT ts::DATE) AS date_count
FROM telemetry
GROUP BY event_id
HAVING copies > 1
