-- The fact of both deliveries, compared with that of the first.
SELECT coalesce(later.event_id, earlier.event_id) AS event_id,
       coalesce(later.vehicle_id, earlier.vehicle_id) AS vehicle_id,
       coalesce(later.ts, earlier.ts) AS ts,
       CASE WHEN earlier.ts IS NULL THEN 'added' WHEN later.ts IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       earlier.miles_segment AS old_miles,
       later.miles_segment AS new_miles
FROM ${drive_events} earlier
FULL JOIN ${drive_events of both_deliveries} later
  ON earlier.event_id IS NOT DISTINCT FROM later.event_id
WHERE change != 'changed' OR (old_miles != new_miles AND abs(old_miles - new_miles) > 1e-7)
