-- Events in their vehicle's order, with the time and the miles since the event before.
SELECT *, coalesce(speed_mph * gap_seconds / 3600, 0) AS miles_segment
FROM (
    SELECT *,
           row_number() OVER track AS step,
           (epoch_us(ts) - lag(epoch_us(ts)) OVER track) / 1e6 AS gap_seconds
    FROM ${silver_events}
    WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY ts, event_id)
)
