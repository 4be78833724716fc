"""Reference SQL for jobs whose result plain SQL can state, one file per job.

Each file is DuckDB SQL over the store's tables registered as views under
their names.  Tests run it beside the Spark job and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` beside this module."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
