-- The null gate on the rows as delivered.
FROM ${gate_findings} WHERE check_name = 'null'
