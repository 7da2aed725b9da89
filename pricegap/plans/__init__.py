"""Predefined queries. Each takes ``(spark, source)`` and returns a DataFrame.

``source`` is a directory of ``TABLE.parquet`` datasets or a warehouse, and is never modified. Queries that run
a job write to a new scratch warehouse in the session's shared directory and return the output stored there.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from pricegap.plans import (
    catalog,
    daily,
    exports,
    insights,
    lookups,
    monitor,
    picks,
    streams,
)
from pricegap.sources.warehouse import Source

Query = Callable[[SparkSession, Source], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all public queries, keyed by name."""
    return {
        name: query
        for module in (
            exports,
            catalog,
            lookups,
            picks,
            monitor,
            daily,
            streams,
            insights,
        )
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
