"""DuckDB statements that state what some queries return, for testing.

Each ``<name>.sql`` file beside the plans holds one statement over the raw
source tables (registered as views under their own names) for the standard
run.  A line ``-- @report_lines`` stands for the shared definitions in
``report_lines.sql``; a line ``-- @<query>`` stands for that query's whole
statement, used as a subquery.
"""

from __future__ import annotations

from importlib import resources

_SHARED = "report_lines"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def duckdb_statement(name: str) -> str:
    """The statement of ``name`` with every ``-- @other`` line expanded."""
    out = []
    for line in _read(name).splitlines():
        stripped = line.strip()
        if stripped.startswith("-- @"):
            other = stripped[4:].strip()
            out.append(_read(other) if other == _SHARED else duckdb_statement(other))
        else:
            out.append(line)
    return "\n".join(out)


def statement_names() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] != _SHARED
    )
