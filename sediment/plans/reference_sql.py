"""DuckDB statements that state what a job returns, used to test the Spark jobs.

Each ``sql/<job>.sql`` reads the input tables as views named after them. Columns whose value is
a run instant or a temporary path are written as typed nulls and are left out of comparisons.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The statement for job ``name``."""
    return resources.files("sediment.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")
