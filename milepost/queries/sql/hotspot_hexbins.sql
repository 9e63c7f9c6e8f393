-- The map's points per hexagon.
FROM ${hexagon_counts of scenario_points}
