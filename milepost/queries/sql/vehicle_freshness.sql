-- The age of each vehicle's newest event.
SELECT vehicle_id,
       bool_or(listed) AS in_roster,
       max(ts) AS last_ts,
       (epoch_us(TIMESTAMPTZ '2025-03-17 02:00:00+00') - epoch_us(last_ts)) / 1e6 AS lag_seconds,
       CASE WHEN lag_seconds <= 43200 THEN 'pass' WHEN lag_seconds <= 86400 THEN 'warn'
            ELSE 'fail' END AS status
FROM (
    SELECT vehicle_id, ts, false AS listed FROM ${dedup_events} WHERE vehicle_id IS NOT NULL
    UNION ALL
    SELECT vehicle_id, NULL, true FROM run_vehicles
)
GROUP BY vehicle_id
