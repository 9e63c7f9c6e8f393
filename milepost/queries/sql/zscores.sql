-- The current run's figures against their baselines.
SELECT metric, value, mean, std, z
FROM ${baselines of append_history}
WHERE run_ts = TIMESTAMPTZ '2025-03-17 02:00:00+00'
