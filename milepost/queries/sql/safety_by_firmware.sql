-- The safety measures by what each vehicle had installed at the time of each event.
WITH entries AS (
    SELECT DISTINCT ON (vehicle_id, changed_at) *
    FROM vehicle_updates
    ORDER BY update_id DESC
)
SELECT changed_at IS NOT NULL AS registered, firmware, sensor_kit,
       count(DISTINCT e.vehicle_id) AS vehicle_count,
       sum(miles_segment) AS total_miles,
       sum(autopilot_segment) AS total_autopilot_miles,
       count(*) FILTER (disengagement) AS disengagement_count,
       count(ts) AS event_count,
       if(disengagement_count = 0, NULL, total_autopilot_miles / disengagement_count)
           AS miles_per_disengagement,
       if(total_autopilot_miles = 0, NULL, 1000 * disengagement_count / total_autopilot_miles)
           AS intervention_rate_per_1k
FROM ${drive_events} e
ASOF LEFT JOIN entries u ON e.vehicle_id = u.vehicle_id AND e.ts >= u.changed_at
GROUP BY registered, firmware, sensor_kit
