-- The volume, freshness and drift checks of each run.
WITH measured AS (
    SELECT *,
           list_position(['row_count', 'max_ts_lag_seconds', 'disengagement_rate',
                          'null_rate_event_id', 'null_rate_vehicle_id', 'null_rate_ts',
                          'null_rate_speed_mph'], metric) AS position,
           if(baseline_runs >= 3 AND metric != 'max_ts_lag_seconds', mean, NULL) AS baseline,
           if(mean > 0, (mean - value) / mean, 0) AS shortfall,
           if(mean > 0, abs(value - mean) / mean, if(value > 0, 'inf'::DOUBLE, 0)) AS move,
           greatest(q1 - value, value - q3) AS outside
    FROM ${baselines}
)
SELECT *,
       CASE position WHEN 1 THEN 'volume_drop' WHEN 2 THEN 'freshness' ELSE 'drift_' || metric END
           AS check_name,
       CASE WHEN position = 2 THEN
                CASE WHEN value <= 43200 THEN 'pass' WHEN value <= 86400 THEN 'warn' ELSE 'fail' END
            WHEN baseline IS NULL OR value IS NULL THEN 'pass'
            WHEN position = 1 THEN
                CASE WHEN shortfall > 0.30 OR z < -2 THEN 'fail'
                     WHEN shortfall > 0.15 OR z < -1.5 THEN 'warn'
                     ELSE 'pass' END
            WHEN move > 1 AND (outside > 3 * (q3 - q1) OR abs(z) > 3) THEN 'fail'
            WHEN move > 0.5 AND (outside > 1.5 * (q3 - q1) OR abs(z) > 2) THEN 'warn'
            ELSE 'pass' END AS status
FROM measured
WHERE position IS NOT NULL
