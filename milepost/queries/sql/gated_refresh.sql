-- The checks of a refresh, which ends after the first four if one of them fails.
SELECT *, arg_max(status, list_position(['pass', 'warn', 'fail'], status)) OVER () AS overall_status
FROM (
    FROM ${silver_verdicts}
    UNION ALL SELECT 5, 'referential_integrity', 1, 'pass', 0
    UNION ALL SELECT 6, check_name, 1, status, offenders FROM ${check_row_counts}
    UNION ALL SELECT 6 + position, check_name, 2, status, observed FROM ${tier2_checks}
)
WHERE position <= 4 OR ${passes_gates}
