"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a dedicated directory, and returns a `DataStreamWriter`
that checkpoints to that directory. The caller sets a trigger and starts the query.

Telemetry can arrive arbitrarily late and no rows may be dropped, so a watermark cannot bound the
state. The jobs therefore store their state in date-partitioned tables, and each micro-batch reads
and rewrites only the affected partitions.
"""
