-- Trip events with null coordinates interpolated, and null weather taken from the nearest event.
WITH sources AS (
    SELECT *,
           if(abs(lat) <= 90 AND abs(lon) <= 180, {us: epoch_us(ts), lat: lat, lon: lon}, NULL)
               AS fix
    FROM ${trip_events}
), guesses AS (
    SELECT *,
           last_value(fix IGNORE NULLS) OVER earlier AS a,
           last_value(fix IGNORE NULLS) OVER later AS b,
           coalesce(last_value(weather IGNORE NULLS) OVER earlier,
                    last_value(weather IGNORE NULLS) OVER later) AS new_weather
    FROM sources
    WINDOW earlier AS (PARTITION BY vehicle_id, trip_number ORDER BY step),
           later AS (PARTITION BY vehicle_id, trip_number ORDER BY step DESC)
), completed AS (
    SELECT *,
           if(a.us = b.us, 0, (epoch_us(ts) - a.us) / (b.us - a.us)) AS progress,
           coalesce(lat, a.lat + (b.lat - a.lat) * progress) AS new_lat,
           coalesce(lon, a.lon + (b.lon - a.lon) * progress) AS new_lon
    FROM guesses
), listed AS (
    SELECT *,
           if(lat IS NULL AND new_lat IS NOT NULL, ['lat'], [])
           || if(lon IS NULL AND new_lon IS NOT NULL, ['lon'], [])
           || if(weather IS NULL AND new_weather IS NOT NULL, ['weather'], []) AS filled
    FROM completed
)
SELECT event_id, vehicle_id, ts, speed_mph, accel, new_lat AS lat, new_lon AS lon,
       autopilot_engaged, disengagement, hard_brake, new_weather AS weather, filled,
       len(filled) > 0 AND new_lat IS NOT NULL AND new_lon IS NOT NULL AND new_weather IS NOT NULL
           AS recovered
FROM listed
