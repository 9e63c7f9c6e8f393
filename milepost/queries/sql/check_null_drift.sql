-- The current run's drift checks on null rates.
FROM ${tier2_checks} WHERE check_name LIKE 'drift_null%'
