-- The current run's freshness check.
FROM ${tier2_checks} WHERE check_name = 'freshness'
