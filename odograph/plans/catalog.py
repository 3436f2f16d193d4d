"""Registry for looking up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from odograph.plans import (
    delivery,
    driving,
    learning,
    movement,
    places,
    reports,
    storage,
    streams,
    track_files,
    traffic,
    trips,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    reports,
    delivery,
    streams,
    storage,
    track_files,
    trips,
    movement,
    driving,
    traffic,
    places,
    learning,
)


def queries() -> dict[str, Query]:
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
