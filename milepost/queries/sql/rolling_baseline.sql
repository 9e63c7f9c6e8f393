-- The baselines of the recorded runs.
FROM ${baselines of run_history}
