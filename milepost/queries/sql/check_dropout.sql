-- The current run's dropout check.
SELECT 8 AS position,
       'vehicle_dropout' AS check_name,
       CASE WHEN gone = 0 THEN 'pass' WHEN 10 * gone >= known THEN 'fail' ELSE 'warn' END AS status,
       if(known = 0, seen, gone)::DOUBLE AS observed,
       known::DOUBLE AS baseline
FROM (SELECT count(*) AS gone FROM ${dropped_vehicles}),
     (SELECT count(*) AS known FROM run_vehicles),
     (SELECT count(*) AS seen FROM ${vehicle_roster})
