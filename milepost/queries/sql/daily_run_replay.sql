-- The eight anomaly checks with each date as a run.
WITH rosters AS (
    SELECT ts::DATE AS run_date,
           coalesce(list(DISTINCT vehicle_id) FILTER (vehicle_id IS NOT NULL), []) AS seen
    FROM ${dedup_events}
    WHERE ts IS NOT NULL
    GROUP BY run_date
),
compared AS (
    SELECT *, len(known) - len(list_intersect(known, seen)) AS gone
    FROM (SELECT *, coalesce(lag(seen) OVER (ORDER BY run_date), []) AS known FROM rosters)
),
checks AS (
    SELECT run_ts::DATE - 1 AS run_date, check_name, status, value AS observed
    FROM ${run_verdicts of daily_runs}
    UNION ALL
    SELECT run_date, 'vehicle_dropout',
           CASE WHEN gone = 0 THEN 'pass' WHEN 10 * gone >= len(known) THEN 'fail' ELSE 'warn' END,
           if(len(known) = 0, len(seen), gone)
    FROM compared
)
SELECT *,
       arg_max(status, list_position(['pass', 'warn', 'fail'], status))
           OVER (PARTITION BY run_date) AS run_status
FROM checks
