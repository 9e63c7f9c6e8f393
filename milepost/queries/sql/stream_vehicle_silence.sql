-- Contacts followed by more than a day without another.
SELECT vehicle_id, last_contact,
       lead(last_contact) OVER (PARTITION BY vehicle_id ORDER BY last_contact) AS resumed_at,
       (epoch_us(coalesce(resumed_at, max(last_contact) OVER ())) - epoch_us(last_contact)) / 1e6
           AS silent_seconds
FROM (
    SELECT DISTINCT vehicle_id, received_at AS last_contact
    FROM telemetry
    WHERE vehicle_id IS NOT NULL AND received_at IS NOT NULL
)
QUALIFY silent_seconds > 86400
