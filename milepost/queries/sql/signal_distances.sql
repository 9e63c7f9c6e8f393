-- The Kolmogorov-Smirnov distance of each signal from the established delivery.
WITH frequencies AS (
    SELECT signal, value, sum(is_baseline) AS in_baseline, sum(1 - is_baseline) AS in_source
    FROM (
        SELECT *, 1 AS is_baseline FROM ${finite_signals of telemetry}
        UNION ALL
        SELECT *, 0 FROM ${finite_signals}
    )
    GROUP BY signal, value
),
shares AS (
    SELECT *,
           sum(in_baseline) OVER so_far / nullif(sum(in_baseline) OVER whole, 0) AS baseline_share,
           sum(in_source) OVER so_far / nullif(sum(in_source) OVER whole, 0) AS source_share
    FROM frequencies
    WINDOW whole AS (PARTITION BY signal), so_far AS (PARTITION BY signal ORDER BY value)
)
SELECT signal,
       coalesce(sum(in_baseline), 0)::BIGINT AS baseline_values,
       coalesce(sum(in_source), 0)::BIGINT AS source_values,
       max(abs(baseline_share - source_share)) AS ks_distance
FROM unnest(['speed_mph', 'accel', 'lat', 'lon']) signals(signal)
LEFT JOIN shares USING (signal)
GROUP BY signal
