-- The gates on deduplicated events.
FROM ${gate_findings of dedup_events}
