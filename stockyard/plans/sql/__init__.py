"""Plain SQL statements of what the reports compute, one file per report, in DuckDB's dialect.

They read the tables under their own names and serve as an independent statement of each
report's result for tests.
"""

from __future__ import annotations

from importlib import resources


def read_sql(name: str) -> str:
    """The text of ``{name}.sql`` in this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
