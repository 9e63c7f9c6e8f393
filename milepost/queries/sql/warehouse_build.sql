-- The rows in each stored table, and what the fact has lost.
SELECT table_name, row_count, offenders AS lost_rows, status
FROM (FROM ${gold_star} UNION ALL SELECT 'silver_events', row_count FROM ${write_table})
LEFT JOIN ${check_row_counts} ON field = table_name
