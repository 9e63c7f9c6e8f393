-- The volume check of every recorded run.
SELECT run_ts, value::BIGINT AS row_count, baseline AS mean,
       if(baseline_runs >= 3, std, NULL) AS std,
       if(baseline_runs >= 3, shortfall, NULL) AS shortfall,
       if(baseline_runs >= 3, z, NULL) AS z,
       status
FROM ${run_verdicts of run_history}
WHERE check_name = 'volume_drop'
