-- The current run's eight anomaly checks.
SELECT position, check_name, status, value AS observed, baseline
FROM ${run_verdicts of append_history}
WHERE run_ts = TIMESTAMPTZ '2025-03-17 02:00:00+00'
UNION ALL
FROM ${check_dropout}
