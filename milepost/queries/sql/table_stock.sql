-- The rows in each table of a warehouse built in full, and the miles in the fact and the metric.
SELECT *,
       if(table_name IN ('fact_drive_events', 'metric_safety'),
          (SELECT sum(miles_segment) FROM ${drive_events}), NULL) AS miles
FROM (
    FROM ${gold_star}
    UNION ALL SELECT 'bronze', count(*) FROM ${source}
    UNION ALL SELECT 'silver_events', count(*) FROM ${silver_events}
    UNION ALL SELECT 'metric_safety', count(*) FROM ${metric_safety}
    UNION ALL SELECT 'disengagement_clusters', count(*) FROM ${disengagement_clusters}
    UNION ALL SELECT 'hard_brakes_bad_weather', count(*) FROM ${hard_brakes_bad_weather}
    UNION ALL
    SELECT 'highspeed_autopilot_poor_weather', count(*) FROM ${highspeed_autopilot_poor_weather}
)
