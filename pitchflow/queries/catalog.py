"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitchflow.queries import (
    events,
    layers,
    loads,
    models,
    quality,
    stages,
    streams,
    tracking,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query packages, keyed by name."""
    return {
        name: member
        for package in (
            loads,
            layers,
            tracking,
            stages,
            events,
            quality,
            streams,
            models,
        )
        for name, member in vars(package).items()
        if inspect.isfunction(member)
        and member.__module__ == package.__name__
        and not name.startswith("_")
    }
