-- The finite values of the four signals, one per row.
FROM (SELECT speed_mph, accel, lat, lon FROM ${dedup_events})
UNPIVOT (value FOR signal IN (speed_mph, accel, lat, lon))
WHERE isfinite(value)
