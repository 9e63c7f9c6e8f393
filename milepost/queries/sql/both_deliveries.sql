-- The established delivery and the next one together.
FROM telemetry UNION ALL BY NAME FROM telemetry_delta
