"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``{name}.sql`` file is a complete query over the source tables, named as
in :mod:`salesmart.schemas`; the star tables are spelled out as common table
expressions.  The test suite runs these in DuckDB and compares the Spark jobs
against them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
