-- Each row's hour of day, date and part of the day.
SELECT event_id, ts, hour(ts) AS hour, ts::DATE AS day,
       coalesce(['night', 'morning', 'afternoon'][hour(ts) // 6 + 1], 'evening') AS time_of_day
FROM ${source}
