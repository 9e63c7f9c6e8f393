-- The events within 30 seconds of a trigger of their vehicle, by merged clip.
WITH triggers AS (
    SELECT event_id, vehicle_id, ts,
           row_number() OVER track AS step,
           coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER track > 60000000, true) AS opens
    FROM ${scenario_flags}
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY ts, event_id)
), clips AS (
    SELECT vehicle_id, clip_number,
           min(ts) - INTERVAL 30 SECONDS AS clip_start,
           max(ts) + INTERVAL 30 SECONDS AS clip_end,
           count(*) AS clip_triggers
    FROM (
        SELECT *,
               count(*) FILTER (opens) OVER (PARTITION BY vehicle_id ORDER BY step) AS clip_number
        FROM triggers
    )
    GROUP BY vehicle_id, clip_number
)
SELECT e.*, clip_number, clip_start, clip_end, clip_triggers,
       row_number() OVER (PARTITION BY e.vehicle_id, clip_number ORDER BY e.ts, e.event_id)
           AS frame,
       t.step IS NOT NULL AS is_trigger
FROM ${dedup_events} e
JOIN clips c ON c.vehicle_id = e.vehicle_id AND e.ts BETWEEN clip_start AND clip_end
LEFT JOIN triggers t ON t.event_id IS NOT DISTINCT FROM e.event_id
