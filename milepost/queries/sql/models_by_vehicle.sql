-- The model of each vehicle id, from the number in it.
SELECT vehicle_id,
       coalesce(['Model S', 'Model 3', 'Model X'][remainder + 1], 'Model Y') AS model
FROM (
    SELECT DISTINCT
           vehicle_id,
           trim(vehicle_id[4:], ' ') AS digits,
           if(regexp_full_match(digits, '[0-9]+'), try_cast(right(digits, 15) AS BIGINT) % 4, NULL)
               AS remainder
    FROM ${source}
)
