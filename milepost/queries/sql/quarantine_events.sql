-- The faulty delivery's events with the rules that each one breaks.
SELECT event_id, len(reasons) = 0 AS accepted, reasons
FROM (
    SELECT event_id,
           [reason FOR reason IN [
               if(event_id IS NULL, 'null_event_id', NULL),
               if(vehicle_id IS NULL, 'null_vehicle_id', NULL),
               if(ts IS NULL, 'null_ts', NULL),
               if(speed_mph IS NULL, 'null_speed_mph', NULL),
               if(speed_mph NOT BETWEEN 0 AND 120, 'range_speed_mph', NULL),
               if(accel NOT BETWEEN -10 AND 10, 'range_accel', NULL),
               if(lat NOT BETWEEN 37.70 AND 37.83, 'range_lat', NULL),
               if(lon NOT BETWEEN -122.52 AND -122.36, 'range_lon', NULL)
           ] IF reason IS NOT NULL] AS reasons
    FROM ${dedup_events of telemetry_suspect}
)
