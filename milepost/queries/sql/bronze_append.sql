-- Each date's rows before and after the next delivery is appended.
SELECT date,
       count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after
FROM (
    SELECT ts::DATE AS date, false AS added FROM telemetry
    UNION ALL
    SELECT ts::DATE, true FROM telemetry_delta
)
GROUP BY date
