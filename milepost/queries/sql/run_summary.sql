-- The summaries of a sound and of a faulty delivery.
SELECT 'telemetry' AS source, * FROM ${current_run}
UNION ALL
SELECT 'telemetry_suspect', * FROM ${current_run of telemetry_suspect}
