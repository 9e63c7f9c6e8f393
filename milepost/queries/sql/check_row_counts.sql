-- The silver events that the fact lacks.
SELECT 'row_counts' AS check_name,
       'fact_drive_events' AS field,
       offenders,
       if(offenders = 0, 'pass', 'warn') AS status
FROM (SELECT ${write_table} - count(*) AS offenders FROM ${drive_events})
