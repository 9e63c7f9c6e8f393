-- The current run's drift check on disengagements.
FROM ${tier2_checks} WHERE check_name = 'drift_disengagement_rate'
