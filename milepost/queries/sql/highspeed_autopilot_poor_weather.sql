-- Fast autopilot events in poor weather, fastest first.
SELECT rank() OVER (ORDER BY speed_mph DESC, event_id) AS rank,
       event_id, ts, vehicle_id, speed_mph, accel, weather, lat_bucket, lon_bucket
FROM ${flagged_events}
WHERE is_fast_poor_weather
