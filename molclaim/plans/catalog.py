"""Catalog of predefined queries and, where available, their DuckDB reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from molclaim.plans import (
    compounds,
    feed,
    landscape,
    learning,
    load_steps,
    pages,
    reports,
    search,
    streams,
    warehouse,
)

_MODULES = (
    feed,
    load_steps,
    warehouse,
    compounds,
    search,
    reports,
    pages,
    landscape,
    learning,
    streams,
)
_SQL_FOLDER = resources.files("molclaim.plans") / "sql"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions by name. Each takes a SparkSession and a directory of input tables."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether ``duckdb_sql`` supports the query. Queries that need chemistry or HTML parsing have no SQL."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def duckdb_sql(name: str) -> str:
    """Return the reference SQL for the named query. It reads from views named after the input tables."""
    views, query = (
        (_SQL_FOLDER / f"{stem}.sql").read_text() for stem in ("shared_views", name)
    )
    return f"{views}\nSELECT * FROM (\n{query})"
