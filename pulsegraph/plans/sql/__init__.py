"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named after the job it describes and reads the input tables as
views of the same name. The test suite runs them next to the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
