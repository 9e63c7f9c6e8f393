-- The sizes of the dashboard tables, with and without the cluster list.
SELECT 'trend_series' AS table_name, count(*) AS row_count, count(*) AS row_count_without_clusters
FROM ${trend_series}
UNION ALL
SELECT 'scenario_points', count(*), (SELECT count(*) FROM ${event_points}) FROM ${scenario_points}
UNION ALL
SELECT 'hotspot_hexbins', count(*), (SELECT count(*) FROM ${hexagon_counts of event_points})
FROM ${hotspot_hexbins}
UNION ALL
VALUES ('metric_cards', 1, 1), ('hotspot_center', 1, 1)
