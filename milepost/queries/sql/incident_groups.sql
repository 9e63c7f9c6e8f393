-- Flagged events with the totals of all flagged events that can be reached from them.
WITH RECURSIVE
flagged AS (
    SELECT event_id, vehicle_id, ts,
           round(lat_bucket * 1000) AS north, round(lon_bucket * 1000) AS east
    FROM ${silver_events}
    WHERE (hard_brake OR disengagement) AND event_id IS NOT NULL AND ts IS NOT NULL
      AND abs(lat) <= 90 AND abs(lon) <= 180
),
linked AS (
    SELECT a.event_id AS one, b.event_id AS other
    FROM flagged a JOIN flagged b
      ON epoch_us(b.ts) BETWEEN epoch_us(a.ts) - 60000000 AND epoch_us(a.ts) + 60000000
     AND abs(a.north - b.north) <= 1 AND abs(a.east - b.east) <= 1
),
reach(origin, reached) AS (
    SELECT event_id, event_id FROM flagged
    UNION
    SELECT origin, other FROM reach JOIN linked ON one = reached
)
SELECT origin AS event_id,
       min(reached) AS incident_id,
       count(*) AS incident_events,
       count(DISTINCT vehicle_id) AS incident_vehicles,
       min(ts) AS start_ts,
       max(ts) AS end_ts
FROM reach JOIN flagged ON flagged.event_id = reached
GROUP BY origin
