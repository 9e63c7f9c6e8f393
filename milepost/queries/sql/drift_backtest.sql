-- The drift checks of every recorded run.
SELECT run_ts, metric, value, mean, q1, q3, z, status
FROM ${run_verdicts of run_history}
WHERE check_name LIKE 'drift%'
