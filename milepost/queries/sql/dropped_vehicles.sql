-- Vehicles of the last roster that this run lacks.
FROM run_vehicles EXCEPT FROM ${vehicle_roster}
