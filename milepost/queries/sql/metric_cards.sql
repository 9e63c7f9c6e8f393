-- The headline numbers.
SELECT miles_per_disengagement, intervention_rate_per_1k, total_miles,
       autopilot_miles, manual_miles, autopilot_miles - manual_miles AS autopilot_minus_manual
FROM ${safety_overall}, (
    SELECT coalesce(sum(miles_segment) FILTER (mode = 'autopilot'), 0) AS autopilot_miles,
           coalesce(sum(miles_segment) FILTER (mode = 'manual'), 0) AS manual_miles
    FROM ${drive_events}
)
