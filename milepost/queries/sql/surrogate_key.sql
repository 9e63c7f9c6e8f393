-- Keys for every pair of vehicle and cell.
SELECT DISTINCT
       dense_rank() OVER (ORDER BY vehicle_id, lat_bucket, lon_bucket) AS visit_key,
       vehicle_id, lat_bucket, lon_bucket
FROM ${silver_events}
