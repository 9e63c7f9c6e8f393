-- The fates of the rows of a sound and of a faulty delivery.
SELECT 'telemetry' AS source, * FROM ${row_fates}
UNION ALL
SELECT 'telemetry_suspect', * FROM ${row_fates of telemetry_suspect}
