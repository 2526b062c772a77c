"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playloom.queries import (
    catalog,
    dataset,
    feedback,
    ingest,
    models,
    monitoring,
    streams,
)

_QUERY_SIGNATURE = {"spark": "SparkSession", "data_dir": "str", "return": "DataFrame"}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions with signature ``(spark, data_dir) -> DataFrame``, keyed by name."""
    return {
        name: function
        for module in (ingest, catalog, dataset, feedback, monitoring, streams, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__ == _QUERY_SIGNATURE
        and name[0] != "_"
    }
