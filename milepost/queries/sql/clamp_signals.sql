-- The faulty delivery with its signals clipped and rounded.
SELECT event_id, vehicle_id, ts,
       if(e.speed_mph IS NULL, NULL, round_even(greatest(0, least(120, e.speed_mph)) * 1e2, 0))
           / 1e2 AS speed_mph,
       if(e.accel IS NULL, NULL, round_even(greatest(-10, least(10, e.accel)) * 1e2, 0))
           / 1e2 AS accel,
       if(e.lat IS NULL, NULL, round_even(greatest(37.70, least(37.83, e.lat)) * 1e6, 0))
           / 1e6 AS lat,
       if(e.lon IS NULL, NULL, round_even(greatest(-122.52, least(-122.36, e.lon)) * 1e6, 0))
           / 1e6 AS lon,
       autopilot_engaged, disengagement, hard_brake, weather,
       (e.speed_mph BETWEEN 0 AND 120 AND e.accel BETWEEN -10 AND 10
        AND e.lat BETWEEN 37.70 AND 37.83 AND e.lon BETWEEN -122.52 AND -122.36) IS FALSE AS clipped
FROM telemetry_suspect e
