-- Each date's events by the days that they took to arrive.
SELECT *,
       sum(event_count) OVER (PARTITION BY event_date ORDER BY days_late)
           / sum(event_count) OVER (PARTITION BY event_date) AS complete_share
FROM (
    SELECT event_date, (arrival_date - event_date)::INT AS days_late, count(*) AS event_count
    FROM (
        SELECT min(ts)::DATE AS event_date, min(received_at)::DATE AS arrival_date
        FROM ${both_deliveries}
        WHERE event_id IS NOT NULL AND ts IS NOT NULL AND received_at IS NOT NULL
        GROUP BY event_id
    )
    GROUP BY ALL
)
