-- The rows received within an hour of their event time.
FROM telemetry WHERE abs(epoch_us(received_at) - epoch_us(ts)) <= 3600e6
