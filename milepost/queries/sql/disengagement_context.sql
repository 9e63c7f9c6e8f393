-- Each disengagement with the 30 seconds before it and the next autopilot event after it.
WITH events AS (SELECT *, epoch_us(ts) AS micros FROM ${tracks})
SELECT own.event_id, own.vehicle_id, own.ts,
       count(earlier.ts) AS prior_events,
       count(*) FILTER (earlier.hard_brake) AS prior_hard_brakes,
       avg(earlier.speed_mph) AS prior_mean_speed,
       min(earlier.accel) AS prior_min_accel,
       (resumed.micros - own.micros) / 1e6 AS seconds_to_reengage
FROM (FROM events WHERE disengagement) own
ASOF LEFT JOIN (FROM events WHERE autopilot_engaged) resumed
  ON resumed.vehicle_id = own.vehicle_id AND own.micros < resumed.micros
LEFT JOIN events earlier
  ON earlier.vehicle_id = own.vehicle_id
 AND earlier.micros >= own.micros - 30000000 AND earlier.micros < own.micros
GROUP BY ALL
