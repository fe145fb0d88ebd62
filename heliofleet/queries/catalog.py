"""Discovery of built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from heliofleet.queries import (
    dashboard,
    feeds,
    files,
    gaps,
    learning,
    loads,
    losses,
    model,
    outages,
    readings,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]
MODULES = (
    files,
    feeds,
    loads,
    readings,
    model,
    losses,
    dashboard,
    trends,
    outages,
    gaps,
    learning,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Find the query modules' public functions annotated as returning a DataFrame, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
