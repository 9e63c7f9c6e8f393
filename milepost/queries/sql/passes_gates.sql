-- Whether a delivery's silver passes the hard gates.
SELECT bool_and(status = 'pass') AS passes FROM ${silver_findings}
