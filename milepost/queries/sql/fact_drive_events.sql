-- Complete events with their surrogate keys and miles.
SELECT event_id, ts, vehicle_key, time_key, weather_key, location_key,
       speed_mph, accel, autopilot_engaged, disengagement, hard_brake, miles_segment
FROM ${drive_events}
JOIN ${dim_vehicle} USING (vehicle_id)
JOIN ${dim_location} USING (lat_bucket, lon_bucket)
JOIN ${dim_time} ON hour_ts = ts_hour
JOIN ${dim_weather} ON condition = weather
