-- The best copy of each event: the earliest, with ties settled by the other fields.
SELECT event_id, vehicle_id, ts, speed_mph, accel, lat, lon,
       autopilot_engaged, disengagement, hard_brake, weather
FROM ${source}
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY ts, vehicle_id, speed_mph, accel, lat, lon,
             autopilot_engaged, disengagement, hard_brake, weather
) = 1
