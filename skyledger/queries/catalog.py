"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    estimates,
    extraction,
    forecasts,
    incremental,
    jobs,
    loading,
    observations,
    quality,
    reports,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    extraction,
    loading,
    quality,
    warehouse,
    incremental,
    jobs,
    reports,
    observations,
    forecasts,
    streams,
    estimates,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
