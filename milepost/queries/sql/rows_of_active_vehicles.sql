-- The delivered rows without those of retired vehicles, and without other copies of their events.
WITH retired AS (
    FROM run_vehicles ANTI JOIN telemetry_delta USING (vehicle_id)
), their_events AS (
    SELECT event_id FROM ${source} SEMI JOIN retired USING (vehicle_id)
)
FROM ${source} ANTI JOIN retired USING (vehicle_id) ANTI JOIN their_events USING (event_id)
