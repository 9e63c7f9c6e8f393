-- The ten latest runs once the established delivery and the next are recorded.
WITH next_run AS (
    SELECT * REPLACE (
        run_ts + INTERVAL 24 HOUR AS run_ts, max_ts_lag_seconds + 86400 AS max_ts_lag_seconds
    )
    FROM ${current_run of telemetry_delta}
)
SELECT *,
       if(recency = 1, (SELECT count(*) FROM ${vehicle_roster of telemetry_delta}), NULL)
           AS roster_size
FROM (
    SELECT *, (rank() OVER (ORDER BY run_ts DESC))::INT AS recency
    FROM (FROM ${append_history} ANTI JOIN next_run USING (run_ts) UNION ALL FROM next_run)
)
WHERE recency <= 10
