-- The daily table of both deliveries, beside the event counts of the first alone.
SELECT later.*, earlier.event_count AS previous_event_count
FROM ${daily_safety of both_deliveries} later
LEFT JOIN ${daily_safety} earlier USING (day, weather)
