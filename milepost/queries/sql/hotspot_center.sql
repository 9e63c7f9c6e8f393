-- The mean of the map's points.
SELECT avg(lat) AS center_lat, avg(lon) AS center_lon, count(*) AS point_count
FROM ${scenario_points}
