-- Each run's metrics beside the statistics of the up to ten runs before it.
WITH series AS (
    FROM (
        SELECT run_ts, rank() OVER (ORDER BY run_ts) AS run, COLUMNS(* EXCLUDE (run_ts))::DOUBLE
        FROM ${source}
    ) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (run_ts, run))))
),
described AS (
    SELECT own.run_ts, own.metric, own.value,
           count(earlier.run) AS baseline_runs,
           avg(earlier.value ORDER BY earlier.run) AS mean,
           stddev_samp(earlier.value ORDER BY earlier.run) AS std,
           quantile_cont(earlier.value, 0.25) AS q1,
           quantile_cont(earlier.value, 0.75) AS q3
    FROM series own
    LEFT JOIN series earlier
      ON earlier.metric = own.metric AND earlier.run BETWEEN own.run - 10 AND own.run - 1
    GROUP BY ALL
)
SELECT *, CASE WHEN value IS NULL THEN NULL WHEN std > 0 THEN (value - mean) / std ELSE 0 END AS z
FROM described
