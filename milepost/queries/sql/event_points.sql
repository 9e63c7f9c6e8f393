-- The map points of the two lists of events alone.
SELECT lat_bucket AS lat, lon_bucket AS lon
FROM ${scenario_mining}
WHERE scenario != 'disengagement_clusters'
