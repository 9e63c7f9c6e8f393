-- The events that meet any mining rule.
SELECT event_id, vehicle_id, ts, lat, lon,
       is_disengagement, is_bad_weather_brake, is_fast_poor_weather
FROM ${flagged_events}
WHERE is_disengagement OR is_bad_weather_brake OR is_fast_poor_weather
