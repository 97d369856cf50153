"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file computes one job's result from the source tables registered as
views under their table names; tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
