-- One map point per row of any scenario list.
SELECT lat_bucket AS lat, lon_bucket AS lon FROM ${scenario_mining}
