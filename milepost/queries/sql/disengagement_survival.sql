-- Kaplan-Meier curves of stint duration per weather group.
WITH durations AS (
    SELECT CASE WHEN start_weather = 'clear' THEN 'clear' WHEN start_weather IS NULL THEN 'unknown'
                ELSE 'poor' END AS weather_group,
           (epoch_us(end_ts) - epoch_us(start_ts)) // 1000000 AS seconds,
           end_reason
    FROM ${autopilot_stints}
),
steps AS (
    SELECT weather_group, seconds, at_risk, count(*) AS disengaged
    FROM (
        SELECT *, count(*) OVER (PARTITION BY weather_group ORDER BY seconds DESC) AS at_risk
        FROM durations
    )
    WHERE end_reason = 'disengagement'
    GROUP BY ALL
)
SELECT *,
       product(1 - disengaged / at_risk) OVER (PARTITION BY weather_group ORDER BY seconds)
           AS survival
FROM steps
