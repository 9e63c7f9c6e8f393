-- The time and the miles since the vehicle's previous event; none for an event on no track.
SELECT event_id, vehicle_id, ts, gap_seconds, miles_segment FROM ${tracks}
UNION ALL
SELECT event_id, vehicle_id, ts, NULL, 0 FROM ${dedup_events} WHERE vehicle_id IS NULL OR ts IS NULL
