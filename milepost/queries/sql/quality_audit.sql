-- The audit of the faulty delivery.
FROM ${audit_checks of telemetry_suspect}
