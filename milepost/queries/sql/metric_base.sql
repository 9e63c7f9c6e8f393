-- Fact rows with their slice labels.
SELECT event_id, mode, weather, time_of_day, miles_segment, disengagement FROM ${drive_events}
