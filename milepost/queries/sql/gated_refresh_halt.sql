-- What is stored after a refresh with the sound delivery and one with the faulty delivery.
SELECT artifact,
       coalesce(if(artifact = 'run_history', count(run), arg_max(written, run)), 0) AS row_count,
       max(run) AS written_by
FROM ${artifacts}
LEFT JOIN (
    SELECT 1, * FROM ${refresh_writes}
    UNION ALL
    SELECT 2, * FROM ${refresh_writes of telemetry_suspect}
) writes(run, artifact, written) USING (artifact)
GROUP BY artifact
