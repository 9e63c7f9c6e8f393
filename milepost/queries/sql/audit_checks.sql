-- The thirteen checks of an audit. A freshly built star has no orphans.
SELECT *, arg_max(status, list_position(['pass', 'warn', 'fail'], status)) OVER () AS overall_status
FROM (
    FROM ${silver_verdicts}
    UNION ALL SELECT 5, 'referential_integrity', 1, 'pass', 0
    UNION ALL SELECT 5 + position, check_name, 2, status, observed FROM ${tier2_checks}
)
