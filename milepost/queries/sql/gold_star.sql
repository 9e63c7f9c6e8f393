-- The rows in each table of the star schema.
SELECT 'dim_vehicle' AS table_name, count(*) AS row_count FROM ${dim_vehicle}
UNION ALL SELECT 'dim_time', count(*) FROM ${dim_time}
UNION ALL SELECT 'dim_weather', count(*) FROM ${dim_weather}
UNION ALL SELECT 'dim_location', count(*) FROM ${dim_location}
UNION ALL SELECT 'fact_drive_events', count(*) FROM ${drive_events}
