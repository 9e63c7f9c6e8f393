-- Everything that a refresh can write.
SELECT unnest([
    'bronze', 'silver_events', 'dim_weather', 'dim_time', 'dim_location', 'dim_vehicle',
    'fact_drive_events', 'metric_safety', 'disengagement_clusters', 'hard_brakes_bad_weather',
    'highspeed_autopilot_poor_weather', 'run_history', 'run_vehicles', 'report'
]) AS artifact
