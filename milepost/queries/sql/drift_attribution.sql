-- The change in the disengagement rate between two deliveries, by slice, as mix and rate effects.
SELECT coalesce(a.slice_dimension, b.slice_dimension) AS slice_dimension,
       coalesce(a.slice_value, b.slice_value) AS slice_value,
       coalesce(a.events, 0) AS baseline_events,
       coalesce(b.events, 0) AS current_events,
       a.rate AS baseline_rate,
       b.rate AS current_rate,
       CASE WHEN count(a.events) OVER () = 0 OR count(b.events) OVER () = 0 THEN NULL
            WHEN a.events IS NULL THEN b.share * b.rate
            WHEN b.events IS NULL THEN -a.share * a.rate
            ELSE (b.share - a.share) * (a.rate + b.rate) / 2 END AS mix_effect,
       coalesce(b.share * b.rate, 0) - coalesce(a.share * a.rate, 0) - mix_effect AS rate_effect
FROM ${slice_shares} a
FULL JOIN ${slice_shares of telemetry_delta} b
  ON a.slice_dimension = b.slice_dimension AND a.slice_value IS NOT DISTINCT FROM b.slice_value
