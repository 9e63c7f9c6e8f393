-- Fact rows with their dimension members.
SELECT event_id, vehicle_id, weather, lat_bucket, lon_bucket FROM ${drive_events}
