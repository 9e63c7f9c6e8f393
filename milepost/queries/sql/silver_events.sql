-- One row per event, with its hour and grid cell.
SELECT *,
       time_bucket(INTERVAL 1 HOUR, ts) AS ts_hour,
       round(lat * 1000) / 1000 AS lat_bucket,
       round(lon * 1000) / 1000 AS lon_bucket
FROM ${dedup_events}
