-- The members of all four dimensions in one table.
SELECT 'dim_vehicle' AS dimension, vehicle_key AS surrogate_key, vehicle_id FROM ${dim_vehicle}
UNION ALL BY NAME
SELECT 'dim_time' AS dimension, time_key AS surrogate_key, hour_ts FROM ${dim_time}
UNION ALL BY NAME
SELECT 'dim_weather' AS dimension, weather_key AS surrogate_key, condition FROM ${dim_weather}
UNION ALL BY NAME
SELECT 'dim_location' AS dimension, location_key AS surrogate_key, lat_bucket, lon_bucket
FROM ${dim_location}
