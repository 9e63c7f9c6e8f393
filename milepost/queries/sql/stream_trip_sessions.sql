-- Trips over distinct readings.
WITH readings AS (
    SELECT vehicle_id, ts,
           bool_or(disengagement) AS disengaged,
           epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY vehicle_id ORDER BY ts) AS pause
    FROM telemetry
    WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY vehicle_id, ts
)
SELECT vehicle_id, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS reading_count,
       count(*) FILTER (disengaged) AS disengaged_readings
FROM (
    SELECT *, sum(if(pause > 300e6, 1, 0)) OVER (PARTITION BY vehicle_id ORDER BY ts) AS trip
    FROM readings
)
GROUP BY vehicle_id, trip
