-- The events without the last fifth of the fleet.
FROM ${dedup_events}
SEMI JOIN (
    FROM ${vehicle_roster}
    QUALIFY row_number() OVER (ORDER BY vehicle_id DESC) > count(*) OVER () // 5
) USING (vehicle_id)
