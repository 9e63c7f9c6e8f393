-- The hard-brake flag, derived where the device sent none.
SELECT event_id, accel,
       coalesce(e.hard_brake, accel < -4) AS hard_brake,
       e.hard_brake IS NULL AND accel IS NOT NULL AS derived
FROM ${dedup_events} e
