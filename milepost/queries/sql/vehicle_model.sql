-- The models of the faulty delivery's vehicle ids.
FROM ${models_by_vehicle of telemetry_suspect}
