"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file is named for the query it checks and runs over views named after
the source tables, with the same parameters as the job's runner.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
