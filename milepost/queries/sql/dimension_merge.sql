-- The established members, followed by those that only the next delivery has.
WITH known AS (SELECT * EXCLUDE (surrogate_key) FROM ${dimension_members}),
added AS (
    SELECT * EXCLUDE (surrogate_key) FROM ${dimension_members of telemetry_delta} EXCEPT FROM known
)
SELECT dimension,
       rank() OVER (
           PARTITION BY dimension
           ORDER BY is_new, vehicle_id, hour_ts, condition, lat_bucket, lon_bucket
       ) AS surrogate_key,
       * EXCLUDE (dimension)
FROM (SELECT false AS is_new, * FROM known UNION ALL SELECT true, * FROM added)
