-- The vehicles of a run.
SELECT DISTINCT vehicle_id FROM ${dedup_events} WHERE vehicle_id IS NOT NULL
