-- What becomes of each delivered row on its way to the fact.
WITH judged AS (
    SELECT disengagement,
           CASE WHEN row_number() OVER copies > 1 THEN 'duplicate'
                WHEN vehicle_id IS NULL THEN 'null_vehicle_id'
                WHEN ts IS NULL THEN 'null_ts'
                WHEN weather IS NULL THEN 'null_weather'
                WHEN lat IS NULL OR lon IS NULL THEN 'null_location'
                ELSE 'in_fact' END AS met
    FROM ${source}
    WINDOW copies AS (
        PARTITION BY event_id
        ORDER BY ts, vehicle_id, speed_mph, accel, lat, lon,
                 autopilot_engaged, disengagement, hard_brake, weather
    )
)
SELECT fate, count(met) AS row_count, count(*) FILTER (disengagement) AS disengagement_count
FROM unnest(['duplicate', 'null_vehicle_id', 'null_ts', 'null_weather', 'null_location', 'in_fact'])
     fates(fate)
LEFT JOIN judged ON met = fate
GROUP BY fate
