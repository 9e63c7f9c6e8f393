-- The distances of the next and of the faulty delivery.
SELECT 'telemetry_delta' AS source, * FROM ${signal_distances of telemetry_delta}
UNION ALL
SELECT 'telemetry_suspect', * FROM ${signal_distances of telemetry_suspect}
