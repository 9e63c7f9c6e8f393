-- Hours with events, keyed in time order.
SELECT DISTINCT
       dense_rank() OVER (ORDER BY day, hour) AS time_key,
       time_bucket(INTERVAL 1 HOUR, ts) AS hour_ts,
       hour, day, time_of_day
FROM ${time_attributes of dedup_events}
