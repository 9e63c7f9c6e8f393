-- The next delivery's events of unknown vehicles.
SELECT vehicle_id, event_id
FROM ${dedup_events of telemetry_delta}
ANTI JOIN ${dim_vehicle} USING (vehicle_id)
