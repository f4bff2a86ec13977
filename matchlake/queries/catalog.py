"""Registry of queries by name, with reference SQL for most of them."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from matchlake.queries import analyses, audits, loads, models, snapshots, streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (snapshots, loads, models, audits, analyses, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_DIR = files("matchlake.queries") / "sql"


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def read_sql(name: str) -> str:
    """Build the DuckDB statement that computes a query's expected result from the input tables.

    The SQL is written for clarity and shares no logic with the Spark code that it validates. A
    ``-- uses: a, b`` directive prepends the named files as common table expressions (CTEs).
    """
    ctes: dict[str, str] = {}

    def add_cte(cte: str) -> None:
        path = (
            _SQL_DIR / f"{cte}.sql"
            if has_sql(cte)
            else _SQL_DIR / "shared" / f"{cte}.sql"
        )
        sql = path.read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte, f"{cte} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
