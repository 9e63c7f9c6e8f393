-- The next delivery's events with the key of their vehicle.
SELECT vehicle_id, event_id, vehicle_key
FROM ${dedup_events of telemetry_delta}
JOIN ${dim_vehicle} USING (vehicle_id)
