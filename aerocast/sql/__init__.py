"""Check SQL: one file per report, stating in plain SQL what the report returns.

The files are written for DuckDB over the landed tables registered as views
under their table names; the test suite runs them and compares their rows
with the Spark jobs of the same name.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the reports that have a check SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The check SQL text of one report."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
