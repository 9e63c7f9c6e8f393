-- Grid cells with events, keyed from south to north and west to east.
SELECT DISTINCT dense_rank() OVER cells AS location_key, lat_bucket, lon_bucket
FROM ${silver_events}
WINDOW cells AS (ORDER BY lat_bucket, lon_bucket)
