-- The current run and the nine before it.
SELECT *, (rank() OVER (ORDER BY run_ts DESC))::INT AS recency
FROM ${append_history}
WHERE run_ts <= TIMESTAMPTZ '2025-03-17 02:00:00+00'
QUALIFY recency <= 10
