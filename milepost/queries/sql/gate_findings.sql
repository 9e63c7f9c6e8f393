-- The offenders of the null, range and uniqueness gates.
WITH checked AS (FROM ${source}),
counted(check_name, field, offenders) AS (
    SELECT 'null', 'event_id', count(*) - count(event_id) FROM checked
    UNION ALL SELECT 'null', 'vehicle_id', count(*) - count(vehicle_id) FROM checked
    UNION ALL SELECT 'null', 'ts', count(*) - count(ts) FROM checked
    UNION ALL SELECT 'null', 'speed_mph', count(*) - count(speed_mph) FROM checked
    UNION ALL
    SELECT 'range', 'speed_mph', count(*) FROM checked WHERE speed_mph NOT BETWEEN 0 AND 120
    UNION ALL SELECT 'range', 'accel', count(*) FROM checked WHERE accel NOT BETWEEN -10 AND 10
    UNION ALL SELECT 'range', 'lat', count(*) FROM checked WHERE lat NOT BETWEEN 37.70 AND 37.83
    UNION ALL SELECT 'range', 'lon', count(*) FROM checked WHERE lon NOT BETWEEN -122.52 AND -122.36
    UNION ALL SELECT 'uniqueness', 'event_id', count(*) - count(DISTINCT event_id) FROM checked
)
SELECT *, if(sum(offenders) OVER (PARTITION BY check_name) > 0, 'fail', 'pass') AS status
FROM counted
