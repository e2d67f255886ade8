"""Plain SQL statements of what each report returns, for DuckDB or any SQL engine.

Each ``sql/<report>.sql`` file states one report over views named like the
network tables, written directly from the report's rules rather than from the
Spark code, so the two can be compared row for row.  Reports evaluated at a
minute of day use the default service minute.
"""

from __future__ import annotations

from importlib import resources


def report_sql() -> dict[str, str]:
    """Report name to its SQL text."""
    folder = resources.files(__package__) / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
