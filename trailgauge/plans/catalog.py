"""Look up built-in queries and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from trailgauge.plans import learning
from trailgauge.plans.feeds import queries as feeds
from trailgauge.plans.movement import queries as movement
from trailgauge.plans.network import queries as network
from trailgauge.plans.streams import queries as streams
from trailgauge.plans.web import queries as web

TOPICS = (web, network, movement, learning, streams, feeds)

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for module in TOPICS
    for file in resources.files(module.__package__).iterdir()
    if file.name.endswith(".sql")
}


def list_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by function name."""
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_reference_sql(name: str) -> bool:
    return name in _SQL_FILES


def get_reference_sql(name: str) -> str:
    """Build one DuckDB statement over a data directory's tables, equivalent to query ``name`` with default parameters.

    The reference SQL is written for clarity, not speed. Dependencies listed on a file's ``-- uses:`` line are prepended
    as common table expressions (CTEs).
    """
    sql_by_name: dict[str, str] = {}

    def collect_ctes(query_name: str) -> None:
        sql = _SQL_FILES[query_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                collect_ctes(dependency)
        sql_by_name.setdefault(query_name, sql)

    collect_ctes(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
