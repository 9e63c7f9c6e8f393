-- Unbroken stretches of autopilot, numbered by the stints that have ended before them.
WITH endings AS (
    SELECT *,
           CASE WHEN disengagement THEN 'disengagement'
                WHEN lead(step) OVER trip IS NULL THEN 'trip_end'
                WHEN lead(autopilot_engaged) OVER trip IS NOT TRUE THEN 'manual' END AS ending
    FROM ${trip_events}
    WINDOW trip AS (PARTITION BY vehicle_id, trip_number ORDER BY step)
),
numbered AS (
    SELECT *,
           1 + count(ending) OVER (
               PARTITION BY vehicle_id ORDER BY step
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS stint_number
    FROM endings
    WHERE autopilot_engaged
)
SELECT vehicle_id, stint_number, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS event_count,
       sum(trip_miles) AS miles,
       first(weather ORDER BY step) AS start_weather,
       max(ending) AS end_reason
FROM numbered
GROUP BY ALL
