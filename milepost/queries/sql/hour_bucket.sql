-- Each delivered row's hour.
SELECT event_id, ts, time_bucket(INTERVAL 1 HOUR, ts) AS ts_hour FROM telemetry
