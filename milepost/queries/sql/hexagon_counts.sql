-- Points per hexagon, by trying every centre near each point.
WITH plane AS (
    SELECT 6371000 * pi() / 180 AS north_m, north_m * cos(radians(37.765)) AS east_m
),
places AS (
    SELECT east_m * (lon + 122.44) AS x, north_m * (lat - 37.765) AS y, count(*) AS points
    FROM ${source}, plane
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY ALL
),
candidates AS (
    SELECT x, y, points,
           (y / 225)::BIGINT + up AS r,
           (x / (150 * sqrt(3)) - y / 450)::BIGINT + across AS q,
           150 * sqrt(3) * (q + r / 2) AS center_x,
           225 * r AS center_y
    FROM places, range(-2, 3) rows_near(up), range(-2, 3) columns_near(across)
),
nearest AS (
    FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY x, y ORDER BY (x - center_x) ** 2 + (y - center_y) ** 2, q DESC, r DESC
    ) = 1
)
SELECT q, r,
       37.765 + center_y / north_m AS center_lat,
       center_x / east_m - 122.44 AS center_lon,
       sum(points)::BIGINT AS point_count
FROM nearest, plane
GROUP BY ALL
