"""SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<job>.sql`` file computes, over tables registered under their own
names, the rows the job of the same name returns. They are used to test the
Spark jobs, never to run them.
"""

from __future__ import annotations

from importlib import resources


def expected_sql_names() -> list[str]:
    """Jobs whose result is stated in SQL."""
    folder = resources.files("annalist.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    """The SQL stating what job ``name`` returns."""
    return resources.files("annalist.plans").joinpath("sql", f"{name}.sql").read_text()
