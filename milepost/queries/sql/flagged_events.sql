-- Fact rows with a flag for each mining rule.
SELECT *,
       disengagement IS TRUE AS is_disengagement,
       (hard_brake AND weather IN ('rain', 'snow')) IS TRUE AS is_bad_weather_brake,
       (mode = 'autopilot' AND speed_mph > 65 AND weather != 'clear') IS TRUE
           AS is_fast_poor_weather
FROM ${drive_events}
