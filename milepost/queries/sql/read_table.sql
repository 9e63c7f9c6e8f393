-- Three columns of silver.
SELECT event_id, ts, speed_mph FROM ${dedup_events}
