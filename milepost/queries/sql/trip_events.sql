-- Events with their trip and the miles that they add to it.
SELECT *,
       count(if(gap_seconds <= 300, NULL, step))
           OVER (PARTITION BY vehicle_id ORDER BY step) AS trip_number,
       if(gap_seconds <= 300, miles_segment, 0) AS trip_miles
FROM ${tracks}
