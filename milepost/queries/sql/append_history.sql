-- The history with the current run recorded.
FROM run_history ANTI JOIN ${current_run} USING (run_ts)
UNION ALL BY NAME
FROM ${current_run}
