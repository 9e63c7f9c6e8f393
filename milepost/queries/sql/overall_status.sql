-- The worst of the current run's anomaly checks.
SELECT arg_max(status, list_position(['pass', 'warn', 'fail'], status)) AS overall_status
FROM ${tier2_checks}
