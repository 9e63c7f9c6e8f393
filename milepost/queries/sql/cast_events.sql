-- The loosely typed export, converted field by field.
WITH trimmed AS (
    SELECT vehicle_id, ts, weather,
           regexp_replace(
               COLUMNS(* EXCLUDE (vehicle_id, ts, weather, diagnostics)),
               '^[[:space:]]+|[[:space:]]+$', '', 'g'
           ) AS "raw_\0",
           '(?i)nan|[+-]?(inf(inity)?|(\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?)' AS number,
           MAP {'true': true, 't': true, 'yes': true, 'y': true, '1': true,
                'false': false, 'f': false, 'no': false, 'n': false, '0': false} AS flags
    FROM telemetry_text
)
SELECT if(raw_event_id SIMILAR TO '[+-]?\d+', try_cast(raw_event_id AS BIGINT), NULL) AS event_id,
       vehicle_id,
       ts,
       if(raw_speed_mph SIMILAR TO number, try_cast(raw_speed_mph AS DOUBLE), NULL) AS speed_mph,
       if(raw_accel SIMILAR TO number, try_cast(raw_accel AS DOUBLE), NULL) AS accel,
       if(raw_lat SIMILAR TO number, try_cast(raw_lat AS DOUBLE), NULL) AS lat,
       if(raw_lon SIMILAR TO number, try_cast(raw_lon AS DOUBLE), NULL) AS lon,
       flags[lower(raw_autopilot_engaged)] AS autopilot_engaged,
       flags[lower(raw_disengagement)] AS disengagement,
       flags[lower(raw_hard_brake)] AS hard_brake,
       weather,
       [name FOR name IN [
           if(event_id IS NULL AND raw_event_id NOTNULL, 'event_id', NULL),
           if(speed_mph IS NULL AND raw_speed_mph NOTNULL, 'speed_mph', NULL),
           if(accel IS NULL AND raw_accel NOTNULL, 'accel', NULL),
           if(lat IS NULL AND raw_lat NOTNULL, 'lat', NULL),
           if(lon IS NULL AND raw_lon NOTNULL, 'lon', NULL),
           if(autopilot_engaged IS NULL AND raw_autopilot_engaged NOTNULL,
              'autopilot_engaged', NULL),
           if(disengagement IS NULL AND raw_disengagement NOTNULL, 'disengagement', NULL),
           if(hard_brake IS NULL AND raw_hard_brake NOTNULL, 'hard_brake', NULL)
       ] IF name IS NOT NULL] AS bad_fields
FROM trimmed
