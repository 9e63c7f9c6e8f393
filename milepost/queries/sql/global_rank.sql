-- All events, fastest first.
SELECT rank() OVER (ORDER BY speed_mph DESC, event_id) AS rank, event_id, speed_mph
FROM ${dedup_events}
