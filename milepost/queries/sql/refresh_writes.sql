-- What one refresh writes, with the number of rows; for the history, the rows that it adds.
SELECT 'bronze' AS artifact, count(*) AS row_count FROM ${source}
UNION ALL SELECT 'silver_events', row_count FROM ${write_table}
UNION ALL SELECT 'report', if(passes, 14, 4) FROM ${passes_gates}
UNION ALL
FROM (
    FROM ${gold_star}
    UNION ALL SELECT 'metric_safety', count(*) FROM ${metric_safety}
    UNION ALL SELECT 'disengagement_clusters', count(*) FROM ${disengagement_clusters}
    UNION ALL SELECT 'hard_brakes_bad_weather', count(*) FROM ${hard_brakes_bad_weather}
    UNION ALL
    SELECT 'highspeed_autopilot_poor_weather', count(*) FROM ${highspeed_autopilot_poor_weather}
    UNION ALL SELECT 'run_vehicles', count(*) FROM ${vehicle_roster}
    UNION ALL SELECT 'run_history', 1
)
WHERE ${passes_gates}
