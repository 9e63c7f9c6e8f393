-- A profile of bronze per date and overall.
SELECT if(grouping(date) = 1, 'all', 'date') AS scope,
       date,
       count(*) AS event_count,
       count(DISTINCT vehicle_id) AS vehicle_count,
       count(DISTINCT ts::DATE) AS date_count,
       count(*) FILTER (disengagement) AS disengagement_count,
       count(*) FILTER (hard_brake) AS hard_brake_count,
       avg(autopilot_engaged::INT) AS autopilot_share
FROM ${read_bronze}
GROUP BY ROLLUP (date)
