-- The event fields that three tables lack or store in another type.
WITH expected(field, kind) AS (
    VALUES ('event_id', 'BIGINT'), ('vehicle_id', 'VARCHAR'), ('ts', 'TIMESTAMP WITH TIME ZONE'),
           ('speed_mph', 'DOUBLE'), ('accel', 'DOUBLE'), ('lat', 'DOUBLE'), ('lon', 'DOUBLE'),
           ('autopilot_engaged', 'BOOLEAN'), ('disengagement', 'BOOLEAN'),
           ('hard_brake', 'BOOLEAN'), ('weather', 'VARCHAR')
),
found AS (
    SELECT 'telemetry' AS table_name, column_name AS field, column_type FROM (DESCRIBE telemetry)
    UNION ALL SELECT 'telemetry_text', column_name, column_type FROM (DESCRIBE telemetry_text)
    UNION ALL SELECT 'telemetry_lines', column_name, column_type FROM (DESCRIBE telemetry_lines)
)
SELECT table_name, field,
       CASE WHEN column_type IS NULL THEN 'missing' WHEN column_type != kind THEN 'wrong_type' END
           AS problem,
       if(count(problem) OVER (PARTITION BY table_name) > 0, 'fail', 'pass') AS status
FROM (SELECT DISTINCT table_name FROM found)
JOIN expected ON true
LEFT JOIN found USING (table_name, field)
