-- Each date's rows of both deliveries.
SELECT ts::DATE AS date,
       count(*) AS row_count,
       count(DISTINCT event_id) AS distinct_events,
       count(*) FILTER (disengagement) AS disengagement_count
FROM ${both_deliveries}
GROUP BY ALL
