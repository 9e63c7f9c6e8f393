-- The next delivery's events that each established dimension cannot resolve.
WITH known AS (FROM ${silver_events}), delivered AS (FROM ${silver_events of telemetry_delta})
SELECT event_id, dimension, if(is_null, 'null_value', 'unknown_value') AS reason
FROM (
    SELECT event_id, 'dim_vehicle' AS dimension, vehicle_id IS NULL AS is_null
    FROM delivered ANTI JOIN known USING (vehicle_id)
    UNION ALL
    SELECT event_id, 'dim_time', ts IS NULL FROM delivered ANTI JOIN known USING (ts_hour)
    UNION ALL
    SELECT event_id, 'dim_weather', weather IS NULL FROM delivered ANTI JOIN known USING (weather)
    UNION ALL
    SELECT event_id, 'dim_location', lat IS NULL OR lon IS NULL
    FROM delivered ANTI JOIN known USING (lat_bucket, lon_bucket)
)
