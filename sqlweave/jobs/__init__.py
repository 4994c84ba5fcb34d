"""Ready-made jobs over the click-log, flagged-key, message, text, score and spend tables.

Every job takes a SparkSession and the folder holding the tables and returns
a lazy DataFrame. Some jobs have a DuckDB statement of their result beside
them (``<job>.sql``), used by the tests as an independent statement of what
the job returns.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str | None:
    """The DuckDB statement of job ``name``'s result, or None."""
    path = resources.files(__name__) / f"{name}.sql"
    return path.read_text() if path.is_file() else None


def result_sql_names() -> list[str]:
    """Names of the jobs that have a DuckDB statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
