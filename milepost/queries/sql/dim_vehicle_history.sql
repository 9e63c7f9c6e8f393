-- The versions of each vehicle, from one load of the whole change log.
WITH entries AS (
    SELECT DISTINCT ON (vehicle_id, changed_at) *, [firmware, sensor_kit] AS attributes
    FROM vehicle_updates
    ORDER BY update_id DESC
),
openings AS (
    FROM entries
    QUALIFY attributes
        IS DISTINCT FROM lag(attributes) OVER (PARTITION BY vehicle_id ORDER BY changed_at)
)
SELECT vehicle_id, (rank() OVER history)::INT AS version, firmware, sensor_kit,
       changed_at AS valid_from, lead(changed_at) OVER history AS valid_to,
       valid_to IS NULL AS is_current
FROM openings
WINDOW history AS (PARTITION BY vehicle_id ORDER BY changed_at)
