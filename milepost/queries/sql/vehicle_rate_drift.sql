-- The drift check on each vehicle's daily rates.
WITH series AS (
    FROM (
        SELECT vehicle_id, ts::DATE AS day,
               avg((disengagement IS TRUE)::INT) AS disengagement_rate,
               avg((hard_brake IS TRUE)::INT) AS hard_brake_rate
        FROM ${tracks}
        GROUP BY ALL
    ) UNPIVOT (value FOR metric IN (disengagement_rate, hard_brake_rate))
),
described AS (
    SELECT *,
           count(*) OVER earlier AS baseline_days,
           avg(value) OVER earlier AS mean,
           if(min(value) OVER earlier < max(value) OVER earlier, stddev_samp(value) OVER earlier, 0)
               AS std,
           quantile_cont(value, 0.25) OVER earlier AS q1,
           quantile_cont(value, 0.75) OVER earlier AS q3
    FROM series
    WINDOW earlier AS (
        PARTITION BY vehicle_id, metric ORDER BY day ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
    )
),
measured AS (
    SELECT *,
           if(mean > 0, abs(value - mean) / mean, if(value > 0, 'inf'::DOUBLE, 0)) - 1e-9 AS move,
           if(std > 0, abs(value - mean) / std, 0) - 1e-9 AS z,
           greatest(q1 - value, value - q3) - 1e-9 AS outside
    FROM described
)
SELECT vehicle_id, day, metric, value, baseline_days, mean,
       CASE WHEN baseline_days < 3 THEN 'pass'
            WHEN move > 1 AND (outside > 3 * (q3 - q1) OR z > 3) THEN 'fail'
            WHEN move > 0.5 AND (outside > 1.5 * (q3 - q1) OR z > 2) THEN 'warn'
            ELSE 'pass' END AS status
FROM measured
