-- Cells ranked by their disengagements.
SELECT rank() OVER (ORDER BY disengagement_count DESC, lat_bucket, lon_bucket) AS rank, *
FROM (
    SELECT lat_bucket, lon_bucket, count(*) FILTER (disengagement) AS disengagement_count
    FROM ${drive_events}
    GROUP BY ALL
)
WHERE disengagement_count > 0
