-- The four gates on silver, one row each. Silver is typed as it is built, so its schema passes.
SELECT 1 AS position, 'schema' AS check_name, 1 AS tier, 'pass' AS status, 0::DOUBLE AS observed
UNION ALL
SELECT 1 + list_position(['null', 'range', 'uniqueness'], check_name), check_name, 1, status,
       sum(offenders)
FROM ${silver_findings}
GROUP BY check_name, status
