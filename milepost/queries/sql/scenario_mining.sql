-- The three scenario lists in one table.
SELECT 'disengagement_clusters' AS scenario, rank, NULL::BIGINT AS event_id,
       lat_bucket, lon_bucket, disengagement_count::DOUBLE AS severity
FROM ${disengagement_clusters}
UNION ALL
SELECT 'hard_brakes_bad_weather', rank, event_id, lat_bucket, lon_bucket, accel
FROM ${hard_brakes_bad_weather}
UNION ALL
SELECT 'highspeed_autopilot_poor_weather', rank, event_id, lat_bucket, lon_bucket, speed_mph
FROM ${highspeed_autopilot_poor_weather}
