-- Cells ranked by the Wilson lower bound of their disengagement share.
WITH cells AS (
    SELECT lat_bucket, lon_bucket,
           count(*) AS n,
           count(*) FILTER (disengagement) AS k,
           count(DISTINCT vehicle_id) FILTER (disengagement) AS disengaged_vehicles,
           1.96::DOUBLE AS z,
           (k + z * z / 2 - z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z) AS rate_low
    FROM ${drive_events}
    WHERE autopilot_engaged
    GROUP BY lat_bucket, lon_bucket
)
SELECT rank() OVER (ORDER BY rate_low DESC, lat_bucket, lon_bucket) AS rank,
       lat_bucket, lon_bucket, n AS autopilot_events, k AS disengagements, disengaged_vehicles,
       k / n AS rate, rate_low
FROM cells
WHERE k > 0
