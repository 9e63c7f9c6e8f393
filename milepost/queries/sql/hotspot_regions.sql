-- Hot cells with the totals of all hot cells that can be reached from them.
WITH RECURSIVE
hot AS (
    FROM ${disengagement_clusters} QUALIFY disengagement_count >= avg(disengagement_count) OVER ()
),
touching AS (
    SELECT a.rank AS one, b.rank AS other
    FROM hot a JOIN hot b
      ON abs(round(a.lat_bucket * 1000) - round(b.lat_bucket * 1000)) <= 1
     AND abs(round(a.lon_bucket * 1000) - round(b.lon_bucket * 1000)) <= 1
),
reach(origin, reached) AS (
    SELECT rank, rank FROM hot
    UNION
    SELECT origin, other FROM reach JOIN touching ON one = reached
)
SELECT own.lat_bucket, own.lon_bucket, own.disengagement_count,
       min(mate.lat_bucket) AS region_lat,
       first(mate.lon_bucket ORDER BY mate.lat_bucket, mate.lon_bucket) AS region_lon,
       count(*) AS region_cells,
       sum(mate.disengagement_count)::BIGINT AS region_disengagements
FROM reach
JOIN hot own ON own.rank = origin
JOIN hot mate ON mate.rank = reached
GROUP BY ALL
