-- The rows in silver.
SELECT count(*) AS row_count FROM ${dedup_events}
