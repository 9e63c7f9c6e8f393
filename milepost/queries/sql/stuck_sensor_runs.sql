-- Ten or more consecutive events of a vehicle with one and the same speed.
SELECT first(event_id ORDER BY step) AS first_event_id,
       vehicle_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS event_count, speed_mph
FROM (
    SELECT *, step - row_number() OVER (PARTITION BY vehicle_id, speed_mph ORDER BY step) AS run
    FROM ${tracks}
    WHERE isfinite(speed_mph) AND speed_mph > 0
)
GROUP BY vehicle_id, speed_mph, run
HAVING count(*) >= 10
