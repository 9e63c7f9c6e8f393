-- Each table before and after the retired vehicles are erased. Members keep their keys, and one
-- that only the new best copy of the event without an id brings is keyed after all earlier ones.
WITH old_members AS (
    FROM ${dimension_members}
), keys AS (
    SELECT kept.dimension AS table_name,
           sum(coalesce(
               known.surrogate_key,
               (SELECT max(surrogate_key) + 1 FROM old_members WHERE dimension = kept.dimension)
           ))::BIGINT AS key_sum
    FROM ${dimension_members of rows_of_active_vehicles} kept
    LEFT JOIN old_members known
        ON (kept.dimension, kept.vehicle_id, kept.hour_ts, kept.condition)
           IS NOT DISTINCT FROM (known.dimension, known.vehicle_id, known.hour_ts, known.condition)
       AND kept.lat_bucket IS NOT DISTINCT FROM known.lat_bucket
       AND kept.lon_bucket IS NOT DISTINCT FROM known.lon_bucket
    GROUP BY kept.dimension
)
SELECT table_name, earlier.row_count AS rows_before, later.row_count AS rows_after,
       later.miles AS miles_after, key_sum
FROM ${table_stock} earlier
JOIN ${table_stock of rows_of_active_vehicles} later USING (table_name)
LEFT JOIN keys USING (table_name)
