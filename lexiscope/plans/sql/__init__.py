"""Reference SQL (DuckDB dialect) stating what some queries return, over tables registered under their names.

Each file is named for the query whose result it computes; tests compare the Spark plan with it.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
