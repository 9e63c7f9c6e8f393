"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

These statements favour clarity over performance, and the tests compare the Spark results against
them. Within a file, `${other}` expands to the statement in `other.sql`, and `${source}` to the
input table: `telemetry`, unless the file is included as `${other of some_table}`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PLACEHOLDER = re.compile(r"\$\{(\w+)(?: of (\w+))?\}")


def has_statement(name: str) -> bool:
    """Return whether a reference SQL file exists for `name`."""
    return (files(__name__) / f"{name}.sql").is_file()


def statement(name: str, source: str = "telemetry") -> str:
    """Load the named SQL file and expand its placeholders."""
    return expand((files(__name__) / f"{name}.sql").read_text(encoding="utf-8"), source)


def expand(template: str, source: str = "telemetry") -> str:
    """Recursively expand the placeholders in a SQL template."""

    def resolve_relation(name: str, source_relation: str) -> str:
        if name == "source":
            return source_relation
        return (
            f"(\n{statement(name, source_relation)})" if has_statement(name) else name
        )

    def replace_placeholder(match: re.Match) -> str:
        return resolve_relation(
            match[1], source_relation=resolve_relation(match[2] or "source", source)
        )

    return _PLACEHOLDER.sub(replace_placeholder, template)
