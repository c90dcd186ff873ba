"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodmill.plans import (
    annotation,
    classifier,
    estimates,
    features,
    keywords,
    labeller,
    loading,
    streams,
    topics,
    tuning,
)

QUERY_MODULES = (
    loading,
    keywords,
    annotation,
    labeller,
    features,
    classifier,
    tuning,
    topics,
    estimates,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by function name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
