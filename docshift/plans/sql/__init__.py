"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file is named after the job it checks and reads the store's tables as
views of the same names.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
