-- Weather conditions, keyed in code point order.
SELECT DISTINCT dense_rank() OVER (ORDER BY weather) AS weather_key, weather AS condition
FROM ${dedup_events}
