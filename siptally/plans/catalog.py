"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from siptally.plans import (
    archive,
    authors,
    builtin,
    cubes,
    estimates,
    findings,
    lexicons,
    matching,
    models,
    posts,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    archive,
    cubes,
    findings,
    matching,
    builtin,
    lexicons,
    posts,
    authors,
    upkeep,
    streams,
    estimates,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def get_query_summary(name: str) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
