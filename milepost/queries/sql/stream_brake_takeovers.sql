-- Hard brakes with each disengagement of the same vehicle up to ten seconds later.
SELECT DISTINCT
       vehicle_id, brake.ts AS brake_ts, takeover.ts AS disengagement_ts,
       (epoch_us(takeover.ts) - epoch_us(brake.ts)) / 1e6 AS delay_seconds
FROM telemetry brake JOIN telemetry takeover USING (vehicle_id)
WHERE brake.hard_brake AND takeover.disengagement AND delay_seconds BETWEEN 0 AND 10
