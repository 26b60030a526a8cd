"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flightmart.queries import (
    checks,
    cube,
    dimensions,
    estimates,
    facts,
    ingestion,
    reports,
    streams,
    warehouses,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            dimensions,
            facts,
            warehouses,
            cube,
            reports,
            checks,
            estimates,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
