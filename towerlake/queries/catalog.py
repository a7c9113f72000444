"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from towerlake.queries import analytics, loads, models, quality, steps, streams

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function of the query packages, keyed by name, in definition order."""
    return {
        name: member
        for package in (loads, steps, quality, analytics, models, streams)
        for name, member in vars(package).items()
        if inspect.isfunction(member)
        and member.__module__ == package.__name__
        and not name.startswith("_")
    }
