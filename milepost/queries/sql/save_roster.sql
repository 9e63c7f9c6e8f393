-- The roster that a run stores.
FROM ${vehicle_roster}
