-- The silver of both deliveries, compared with that of the first.
SELECT merged.*,
       CASE WHEN earlier.event IS NULL THEN 'inserted'
            WHEN earlier.event IS DISTINCT FROM merged THEN 'updated'
            ELSE 'unchanged' END AS change
FROM ${silver_events of both_deliveries} merged
LEFT JOIN (SELECT event_id, event FROM ${silver_events} event) earlier
  ON earlier.event_id IS NOT DISTINCT FROM merged.event_id
