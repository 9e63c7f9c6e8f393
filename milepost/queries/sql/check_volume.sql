-- The current run's volume check.
FROM ${tier2_checks} WHERE check_name = 'volume_drop'
