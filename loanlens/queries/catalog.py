"""Catalog of predefined queries, keyed by name, for the CLI and tests."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loanlens.queries import (
    balances,
    behaviour,
    customers,
    enquiries,
    exposure,
    income,
    intake,
    maintenance,
    models,
    postings,
    quality,
    reports,
    schedules,
    servicing,
    streams,
)

_MODULES = (
    exposure,
    income,
    behaviour,
    customers,
    enquiries,
    balances,
    schedules,
    quality,
    models,
    reports,
    intake,
    postings,
    servicing,
    maintenance,
    streams,
)


class Query(NamedTuple):
    """A predefined query and its optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return all ``(spark, folder)`` queries defined in the query modules, keyed by name."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
