-- Each delivered row's grid cell.
SELECT event_id, lat, lon,
       round(lat * 1000) / 1000 AS lat_bucket,
       round(lon * 1000) / 1000 AS lon_bucket
FROM telemetry
