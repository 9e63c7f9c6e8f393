-- The null and range gates per source and hour of arrival.
SELECT source,
       time_bucket(INTERVAL 1 HOUR, received_at) AS arrival_hour,
       count(*) AS row_count,
       count(*) FILTER (event_id IS NULL OR vehicle_id IS NULL OR ts IS NULL OR speed_mph IS NULL)
           AS null_rows,
       count(*) FILTER (NOT (
           speed_mph BETWEEN 0 AND 120 AND accel BETWEEN -10 AND 10
           AND lat BETWEEN 37.70 AND 37.83 AND lon BETWEEN -122.52 AND -122.36
       )) AS range_rows,
       if(null_rows + range_rows > 0, 'fail', 'pass') AS status
FROM (
    SELECT 'telemetry' AS source, * FROM telemetry
    UNION ALL
    SELECT 'telemetry_suspect', * FROM telemetry_suspect
)
GROUP BY source, arrival_hour
