-- Each vehicle's figures beside the intervention rate of its model.
WITH vehicles AS (
    SELECT vehicle_id, model,
           sum(miles_segment) AS total_miles,
           sum(autopilot_segment) AS total_autopilot_miles,
           count(*) FILTER (disengagement) AS disengagement_count,
           count(ts) AS event_count,
           if(disengagement_count = 0, NULL, total_autopilot_miles / disengagement_count)
               AS miles_per_disengagement,
           if(total_autopilot_miles = 0, NULL, 1000 * disengagement_count / total_autopilot_miles)
               AS intervention_rate_per_1k,
           count(DISTINCT ts::DATE) AS active_days,
           count(*) FILTER (hard_brake) AS hard_brake_count,
           median(speed_mph) FILTER (speed_mph BETWEEN 0 AND 120) AS median_speed_mph
    FROM ${drive_events}
    JOIN ${models_by_vehicle} USING (vehicle_id)
    GROUP BY vehicle_id, model
),
models AS (
    SELECT model,
           1000 * sum(disengagement_count) / nullif(sum(total_autopilot_miles), 0)
               AS model_rate_per_1k
    FROM vehicles
    GROUP BY model
)
SELECT *, intervention_rate_per_1k / nullif(model_rate_per_1k, 0) AS relative_rate
FROM vehicles JOIN models USING (model)
