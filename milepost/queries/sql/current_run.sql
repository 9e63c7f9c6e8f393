-- The summary of the current run.
SELECT TIMESTAMPTZ '2025-03-17 02:00:00+00' AS run_ts,
       count(*) AS row_count,
       avg((disengagement IS TRUE)::INT) AS disengagement_rate,
       avg((autopilot_engaged IS TRUE)::INT) AS autopilot_share,
       (epoch_us(run_ts) - epoch_us(max(ts))) / 1e6 AS max_ts_lag_seconds,
       count(DISTINCT vehicle_id) AS distinct_vehicle_count,
       avg((COLUMNS('^(event_id|vehicle_id|ts|speed_mph)$') IS NULL)::INT) AS "null_rate_\0"
FROM ${dedup_events}
