-- The gates on the silver of a sound and of a faulty delivery.
SELECT 'telemetry' AS source, * FROM ${silver_findings}
UNION ALL
SELECT 'telemetry_suspect', * FROM ${silver_findings of telemetry_suspect}
