"""Build the tracks, steps and runs shared by the trip analyses.

The point table stores every delivered record. A *track* is the cleaned form of one trip: its points
with a valid position, deduplicated by timestamp (keeping the first stored) and sorted by time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, min_by, struct, when

from odograph.functions.geodesy import geodesic_m
from odograph.functions.positions import ZONES_PER_DEGREE, grid_index, has_position
from odograph.functions.times import seconds_between
from odograph.operators.ordering import (
    SlicedWindowFunction,
    OrderedGroups,
    last_non_null,
    group_and_sort,
    previous,
)

TRIP_KEYS = ("trip_id",)
DEVICE_KEYS = ("user_id",)
DEVICE_TRIP_KEYS = ("user_id", "trip_id")
TIME_ORDER = ("ts", "id")
ENDPOINT_ZONE_COLUMNS = {
    "from_lat": "start_lat",
    "from_lon": "start_lon",
    "to_lat": "end_lat",
    "to_lon": "end_lon",
}
_FIX_COLUMNS = ("ts", "lat", "lon")


def positioned_points(
    points: DataFrame, keys: Sequence[str], *, like: DataFrame | None = None
) -> OrderedGroups:
    """Return each group's points with a valid position in time order, including resent duplicates.

    For ``like`` see ``group_and_sort``.
    """
    return group_and_sort(points, keys, TIME_ORDER, like=like).where(has_position())


def tracks(
    points: DataFrame, keys: Sequence[str] = TRIP_KEYS, *, like: DataFrame | None = None
) -> OrderedGroups:
    """Return each trip's track, with the previous point's timestamp as ``prev_ts``."""
    return (
        positioned_points(points, keys, like=like)
        .along(prev_ts=previous("ts"))
        .where("NOT ts <=> prev_ts")
    )


def with_steps(
    points: OrderedGroups,
    distance_fn: Callable[..., Column] = geodesic_m,
    **window_exprs: SlicedWindowFunction,
) -> OrderedGroups:
    """Add ``prev_lat``, ``prev_lon`` and the step distance ``step_m``, all null for a group's first point.

    Any ``window_exprs`` are evaluated in the same pass.
    """
    lagged = points.along(
        prev_lat=previous("lat"), prev_lon=previous("lon"), **window_exprs
    )
    return lagged.with_columns(step_m=distance_fn("prev_lat", "prev_lon", "lat", "lon"))


def step_seconds() -> Column:
    return seconds_between("prev_ts", "ts")


def deduplicate_by_timestamp(
    points: DataFrame, keys: Sequence[str] = TRIP_KEYS
) -> DataFrame:
    """Keep the first stored row per trip and timestamp, for analyses that do not need sorted input."""
    value_columns = [name for name in points.columns if name not in (*keys, "ts")]
    return points.groupBy(*keys, "ts").agg(
        *(min_by(name, "id").alias(name) for name in value_columns)
    )


def track_endpoints(
    points: DataFrame, keys: Sequence[str] = DEVICE_TRIP_KEYS
) -> DataFrame:
    """Return the time and position of each track's first and last point. Only one row per trip is shuffled."""
    first_point = F.min(struct("ts", "id", "lat", "lon")).alias("start")
    last_point = F.max(struct("ts", bitwise_not("id"), "lat", "lon")).alias("end")
    fields = [
        col(f"{endpoint}.{name}").alias(f"{endpoint}_{name}")
        for endpoint in ("start", "end")
        for name in _FIX_COLUMNS
    ]
    endpoints = (
        points.where(has_position())
        .groupBy(*reversed(keys))
        .agg(first_point, last_point)
        .select(*keys, *fields)
    )
    return endpoints.withColumn("duration_s", seconds_between("start_ts", "end_ts"))


def with_endpoint_zones(endpoints: DataFrame) -> DataFrame:
    """Add the zone indices ``from_lat``, ``from_lon``, ``to_lat`` and ``to_lon`` to ``track_endpoints`` output."""
    return endpoints.withColumns(
        {
            zone_col: grid_index(coord_col, ZONES_PER_DEGREE)
            for zone_col, coord_col in ENDPOINT_ZONE_COLUMNS.items()
        }
    )


def runs(
    groups: OrderedGroups, condition: Column, unbroken: Column | None = None
) -> DataFrame:
    """Return the maximal runs of consecutive rows matching ``condition``, plus the row that terminates each run.

    ``run_start`` is the run's first value of the leading sort column, and ``in_run`` is false for the terminating row.
    A matching row for which ``unbroken`` is false starts a new run.
    """
    flagged = groups.with_columns(in_run=coalesce(condition, lit(False))).along(
        after_run=previous("in_run")
    )
    continues_run = (
        col("after_run") if unbroken is None else col("after_run") & unbroken
    )
    starts_run = col("in_run") & ~coalesce(continues_run, lit(False))
    run_start = last_non_null(when(starts_run, col(groups.order[0])))
    return (
        flagged.where("in_run OR after_run")
        .along(run_start=run_start)
        .own_rows()
        .drop("after_run")
    )
