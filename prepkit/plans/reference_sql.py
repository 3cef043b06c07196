"""DuckDB SQL that states what several named queries return, used as an independent check.

Each ``sql/<name>.sql`` file is one SELECT over views named after the tables. The SQL is
written from the query descriptions, not from the Spark code, so a test that compares the
two catches mistakes in either.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL for query ``name``."""
    return resources.files("prepkit.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("prepkit.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
