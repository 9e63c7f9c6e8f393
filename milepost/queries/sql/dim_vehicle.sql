-- One current row per vehicle, keyed in code point order.
SELECT rank() OVER (ORDER BY m.vehicle_id) AS vehicle_key,
       m.vehicle_id, m.model,
       min(e.ts) AS valid_from, NULL::TIMESTAMPTZ AS valid_to, true AS is_current
FROM ${dedup_events} e
JOIN ${models_by_vehicle} m ON m.vehicle_id IS NOT DISTINCT FROM e.vehicle_id
GROUP BY m.vehicle_id, m.model
