-- The rows in each date folder.
SELECT date, count(*) AS row_count FROM ${read_bronze} GROUP BY date
