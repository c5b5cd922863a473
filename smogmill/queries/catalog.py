"""Catalog of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from smogmill.queries import (
    audits,
    dashboard,
    landing,
    layers,
    lookups,
    models,
    refreshes,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    landing,
    layers,
    refreshes,
    streams,
    dashboard,
    lookups,
    audits,
    reports,
    models,
)


def all_queries() -> dict[str, Query]:
    """Collect the query modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
