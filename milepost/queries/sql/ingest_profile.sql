-- A profile of the next delivery.
FROM ${bronze_ingest of telemetry_delta}
