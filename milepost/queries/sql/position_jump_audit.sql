-- Hops between a vehicle's positions that 120 mph and 100 metres of slack cannot explain.
WITH hops AS (
    SELECT *,
           lag(event_id) OVER track AS previous_event_id,
           (epoch_us(ts) - lag(epoch_us(ts)) OVER track) / 1e6 AS gap_seconds,
           lag(lat) OVER track AS from_lat,
           lag(lon) OVER track AS from_lon
    FROM ${dedup_events}
    WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY ts, event_id)
)
SELECT event_id, vehicle_id, ts, previous_event_id, gap_seconds,
       2 * 6371000 * asin(least(1, sqrt(
           sin(radians(lat - from_lat) / 2) ** 2
           + cos(radians(lat)) * cos(radians(from_lat)) * sin(radians(lon - from_lon) / 2) ** 2
       ))) AS distance_m
FROM hops
WHERE distance_m > 100 + 53.6448 * gap_seconds
