-- The last recorded roster.
FROM run_vehicles
