"""Vehicle movement detection based on the mean step distance between consecutive points.

The mean step measures path length rather than displacement, so a loop counts as movement while
the centimetre-level jitter of a parked receiver does not.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    isnotnull,
    lag,
    lit,
    try_divide,
)

from odograph.functions.geodesy import geodesic_m
from odograph.operators.ordering import OrderedGroups, previous, row_number
from odograph.operators.tracks import (
    DEVICE_TRIP_KEYS,
    positioned_points,
    step_seconds,
    with_steps,
)

# Standard device settings: the window size in points, and the mean step in metres below which it is stationary.
WINDOW_POINTS = 300
MOVEMENT_THRESHOLD_M = 0.1


def validate_window(window: int) -> None:
    if window < 2:
        raise ValueError(
            f"a window needs at least two points to hold a step, got {window}"
        )


def step_distances(points: DataFrame) -> DataFrame:
    """Return each point's predecessor in its trip, with the elapsed seconds and distance in metres."""
    steps = with_steps(
        positioned_points(points, DEVICE_TRIP_KEYS),
        prev_id=previous("id"),
        prev_ts=previous("ts"),
    )
    return steps.rows.select(
        "id", *DEVICE_TRIP_KEYS, "prev_id", step_seconds().alias("step_s"), "step_m"
    )


def has_moved(
    groups: OrderedGroups, threshold_m: float = MOVEMENT_THRESHOLD_M
) -> DataFrame:
    """Return each group's mean step and whether it reaches the threshold; both are null for a single point."""
    grouped_steps = with_steps(groups).rows.groupBy(*groups.keys)
    step_stats = grouped_steps.agg(
        count("*").alias("points"), avg("step_m").alias("mean_step_m")
    )
    return step_stats.withColumn("moved", col("mean_step_m") >= threshold_m)


def movement_check(
    points: DataFrame, threshold_m: float = MOVEMENT_THRESHOLD_M
) -> DataFrame:
    """Apply ``has_moved`` to each trip in the point table."""
    return has_moved(positioned_points(points, DEVICE_TRIP_KEYS), threshold_m)


def rolling_movement(
    points: DataFrame,
    window: int = WINDOW_POINTS,
    threshold_m: float = MOVEMENT_THRESHOLD_M,
) -> DataFrame:
    """Compute the rolling mean step over the last ``window`` points, for every point with a full window.

    Spark re-aggregates a sliding frame for each row. The difference of two running sums costs the same for
    any window size, and summing the integer and fractional metres separately preserves precision on long trips.
    """
    validate_window(window)
    lookback = window - 1
    trips = with_steps(positioned_points(points, DEVICE_TRIP_KEYS)).looking_back(
        lookback
    )
    trip_window = trips.slice_window
    running_window = trip_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    step = coalesce("step_m", lit(0.0))

    def window_delta(total_col: str) -> Column:
        return col(total_col) - lag(total_col, lookback).over(trip_window)

    return (
        trips.with_columns(
            _whole=F.sum(floor(step)).over(running_window),
            _rest=F.sum(step % 1).over(running_window),
        )
        .with_columns(
            window_start=lag("ts", lookback).over(trip_window),
            mean_step_m=(window_delta("_whole") + window_delta("_rest")) / lookback,
        )
        .own_rows()
        .where(isnotnull("window_start"))
        .select("id", *DEVICE_TRIP_KEYS, "window_start", "mean_step_m")
        .withColumn("still", col("mean_step_m") < threshold_m)
    )


def blocks(
    groups: OrderedGroups,
    size: int,
    threshold_m: float,
    distance_fn: Callable[..., Column] = geodesic_m,
) -> DataFrame:
    """Split each group into blocks of ``size`` points, collect their ``trip_ids`` and flag stationary full blocks.

    A step that crosses a block boundary is excluded from both blocks.
    """
    validate_window(size)
    intra_block_step = expr(f"if((point_no - 1) % {size} > 0, step_m, 0)")
    block_keys = [*groups.keys, "block_no"]
    return (
        with_steps(groups, distance_fn, point_no=row_number())
        .rows.withColumn("block_no", expr(f"(point_no - 1) div {size} + 1"))
        .groupBy(*block_keys, col("trip_id").alias("source"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("points"),
            F.sum(intra_block_step).alias("path_m"),
        )
        .groupBy(*block_keys)
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("points").alias("points"),
            try_divide(F.sum("path_m"), F.sum("points") - 1).alias("mean_step_m"),
            collect_list("source").alias("trip_ids"),
        )
        .withColumn(
            "still", (col("points") == size) & (col("mean_step_m") < threshold_m)
        )
    )


def standstill_blocks(
    points: DataFrame,
    size: int = WINDOW_POINTS,
    threshold_m: float = MOVEMENT_THRESHOLD_M,
) -> DataFrame:
    """Run the standstill check on every full block of each trip, as a device does on its home network."""
    block_stats = blocks(positioned_points(points, DEVICE_TRIP_KEYS), size, threshold_m)
    return block_stats.where(col("points") == size).drop("points", "trip_ids")
