-- Live silver ends up equal to a full build.
FROM ${silver_events}
