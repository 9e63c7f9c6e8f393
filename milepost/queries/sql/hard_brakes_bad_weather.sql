-- Hard brakes in rain or snow, hardest first.
SELECT rank() OVER (ORDER BY accel, event_id) AS rank,
       event_id, ts, vehicle_id, speed_mph, accel, weather, lat_bucket, lon_bucket
FROM ${flagged_events}
WHERE is_bad_weather_brake
