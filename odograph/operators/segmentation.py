"""Segment each device's history into trips at standstills.

A device buffers its last N points. When a point is recorded on the home network and the buffer is
full, it runs a *standstill test*: it averages the buffered step distances and clears the buffer.
A mean below the threshold ends the trip. No tests run offline, so a traffic jam never ends a trip.

The position of each test depends on the previous test, which a window function cannot express.
A high-volume device can still be split across tasks, because its history can be sliced at any
boundary that no tested buffer spans, and those boundaries depend only on the online flags.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    posexplode,
    shiftrightunsigned,
    when,
    xxhash64,
)

from odograph.functions.geodesy import geodetic_to_ecef, short_geodesic_m
from odograph.functions.positions import in_range
from odograph.operators.cleaning import drop_consecutive_duplicates, with_settings
from odograph.operators.movement import (
    MOVEMENT_THRESHOLD_M,
    WINDOW_POINTS,
    blocks,
    validate_window,
)
from odograph.operators.ordering import (
    Arrays,
    OrderedGroups,
    aggregate_preceding_slices,
    group_and_sort,
    running_sum,
    get_shuffle_partitions,
)
from odograph.operators.tracks import DEVICE_KEYS, positioned_points
from odograph.workspace import checkpoint_dataframe

REQUIRED_COLUMNS = ("user_id", "seq", "lat", "lon", "is_online")


class _SegmentationState(NamedTuple):
    buffer: np.ndarray
    trips_ended: int
    first_seq: int


def segment_trips(
    points: DataFrame,
    window: int | Column = WINDOW_POINTS,
    threshold_m: float = MOVEMENT_THRESHOLD_M,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``tested``, ``ends_trip``, ``trip_no`` and ``new_trip_id`` to cleaned points.

    ``window`` may be a column that is constant within a device. The id is a hash of the device, its
    first ``seq`` and the trip number, so it is deterministic across reruns and task retries.
    Columns beyond ``REQUIRED_COLUMNS`` add Arrow serialisation overhead. For ``like`` see ``group_and_sort``.
    """
    if isinstance(window, int):
        validate_window(window)
    devices = group_and_sort(points, DEVICE_KEYS, ["seq"], like=like).with_columns(
        _window=lit(window)
    )
    if devices.is_cut:
        devices = devices.settled()
        devices = devices.cut_after(_align_slice_boundaries(devices))
    # Out-of-range positions get null ECEF coordinates, so a buffer containing one never counts as a standstill.
    ecef_columns = dict(
        zip(
            ("_x", "_y", "_z"),
            (when(in_range(), axis) for axis in geodetic_to_ecef("lat", "lon")),
        )
    )
    segmented = (
        devices.with_columns(**ecef_columns)
        .scan(
            partial(_run_standstill_tests, threshold_m=threshold_m),
            reads=["seq", "is_online", "_window", *ecef_columns],
            adds="tested boolean, ends_trip boolean, _ended_here long, _slice_start long",
        )
        .settled()
        .along(
            _ended_earlier=aggregate_preceding_slices(
                F.sum, col("ends_trip").cast("long")
            ),
            _start=aggregate_preceding_slices(F.min, "seq"),
        )
        .rows.withColumn("trip_no", expr("1 + _ended_here + nvl(_ended_earlier, 0)"))
    )
    trip_id = derived_trip_id(coalesce("_start", "_slice_start"))
    return segmented.select(
        *points.columns, "tested", "ends_trip", "trip_no", trip_id.alias("new_trip_id")
    )


def segment_by_config(
    points: DataFrame, configs: DataFrame, *, like: DataFrame | None = None
) -> DataFrame:
    """Run ``segment_trips`` with each device's configured window size."""
    return segment_trips(
        with_settings(points, configs, "shutdown_timer_s"),
        configured_window(),
        like=like,
    )


def configured_window() -> Column:
    """Return the device's window size. Despite its name, ``shutdown_timer_s`` counts points."""
    return greatest("shutdown_timer_s", lit(2))


def derived_trip_id(first_seq: Column | str) -> Column:
    """Derive a deterministic trip id from ``user_id``, the first ``seq`` in the device's history and ``trip_no``."""
    return shiftrightunsigned(xxhash64("user_id", first_seq, "trip_no"), 1)


def derived_trips(segmented: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``segment_trips`` output to one row per trip; ``closed`` is true if a standstill ended it."""
    return segmented.groupBy("user_id", "trip_no").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        count("*").alias("points"),
        bool_or("ends_trip").alias("closed"),
        *extra_aggs,
    )


def segment_stored_points(
    points: DataFrame,
    window: int = WINDOW_POINTS,
    threshold_m: float = MOVEMENT_THRESHOLD_M,
) -> DataFrame:
    """Recompute trips from the point table, testing every ``window``-th point as if devices were always online."""
    # Trips from a cloned device address alternate between distant towns; those distances need not be exact.
    history = drop_consecutive_duplicates(positioned_points(points, DEVICE_KEYS))
    tested_blocks = checkpoint_dataframe(
        blocks(history, window, threshold_m, short_geodesic_m)
    )
    trip_end_flag = col("still").cast("long")
    trip_blocks = (
        group_and_sort(tested_blocks, DEVICE_KEYS, ["block_no"])
        .along(ended=running_sum(trip_end_flag))
        .rows
    )
    return (
        trip_blocks.select("*", posexplode("trip_ids").alias("nth_source", "source"))
        .groupBy("user_id", (col("ended") - trip_end_flag + 1).alias("trip_no"))
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum(when(col("nth_source") == 0, col("points"))).alias("points"),
            count_distinct("source").alias("source_trips"),
            bool_or("still").alias("closed"),
        )
    )


def _run_standstill_tests(
    points: Arrays, progress: _SegmentationState | None, threshold_m: float
) -> tuple[list, _SegmentationState]:
    """Run the standstill tests for one batch of a device's points and return the output columns and new state."""
    window = int(points["_window"][0])
    num_points = len(points["seq"])
    buffer, trips_ended, first_seq = progress or _SegmentationState(
        np.empty((0, 3)), 0, points["seq"][0]
    )
    num_buffered = len(buffer)
    positions = np.concatenate(
        [buffer, np.column_stack([points["_x"], points["_y"], points["_z"]])]
    )
    # For steps short enough to be a standstill, Euclidean distance matches geodesic distance.
    step_distances = np.linalg.norm(np.diff(positions, axis=0), axis=1)
    online_indices = np.flatnonzero(points["is_online"]) + num_buffered

    tested = np.zeros(num_points, bool)
    ends_trip = np.zeros(num_points, bool)
    buffer_start = 0
    while (next_test := online_indices.searchsorted(buffer_start + window - 1)) < len(
        online_indices
    ):
        test_index = online_indices[next_test]
        tested[test_index - num_buffered] = True
        ends_trip[test_index - num_buffered] = (
            step_distances[test_index - window + 1 : test_index].sum() / (window - 1)
            < threshold_m
        )
        buffer_start = test_index + 1

    cumulative_ends = trips_ended + np.cumsum(ends_trip)
    progress = _SegmentationState(
        positions[buffer_start:][1 - window :], cumulative_ends[-1], first_seq
    )
    return [
        tested,
        ends_trip,
        cumulative_ends - ends_trip,
        np.full(num_points, first_seq),
    ], progress


def _align_slice_boundaries(devices: OrderedGroups) -> list[tuple]:
    """Move slice boundaries so that no tested buffer spans them. Collects at most one row per slice."""
    transitions = (
        devices.cut_rows.select(*devices.slice_keys, "seq", "is_online", "_window")
        .repartition(
            get_shuffle_partitions(devices.rows.sparkSession), *devices.slice_keys
        )
        .groupBy(*devices.slice_keys)
        .applyInPandas(
            _compute_slice_transitions,
            "user_id long, first_seq long, size long, window long, place long, seq long, left_over long",
        )
    )
    boundaries = transitions.groupBy("user_id").applyInPandas(
        _resolve_slice_boundaries, "user_id long, seq long"
    )
    return [tuple(row) for row in boundaries.collect()]


def _compute_slice_transitions(points: pd.DataFrame) -> pd.DataFrame:
    """Count the untested points at the end of a slice for each possible position of its first test.

    A final sentinel row, positioned past the end of the slice, covers the case where no test runs.
    """
    points = points.sort_values("seq")
    seq = points["seq"].to_numpy()
    size = len(points)
    window = int(points["_window"].iloc[0])
    online_indices = np.flatnonzero(points["is_online"])
    next_test = online_indices.searchsorted(online_indices + window)
    last_test = np.where(
        next_test < len(online_indices), next_test, np.arange(len(online_indices))
    )
    while not np.array_equal(updated_last_test := last_test[last_test], last_test):
        last_test = updated_last_test
    candidates = slice(online_indices.searchsorted(window - 1) + 1)
    return pd.DataFrame(
        {
            "user_id": points["user_id"].iloc[0],
            "first_seq": seq[0],
            "size": size,
            "window": window,
            "place": np.append(online_indices[candidates], size + window),
            "seq": np.append(seq[online_indices[candidates]], 0),
            "left_over": np.append(size - 1 - online_indices[last_test[candidates]], 0),
        }
    )


def _resolve_slice_boundaries(outcomes: pd.DataFrame) -> pd.DataFrame:
    """Choose safe boundaries by scanning one device's slices in order, carrying over the untested point count."""
    boundaries, num_untested = [], 0
    for first_seq, transitions in outcomes.sort_values("place").groupby("first_seq"):
        first_test = next(
            transitions[
                transitions["place"] + num_untested >= transitions["window"] - 1
            ].itertuples()
        )
        if min(first_test.place, first_test.size) >= first_test.window - 1:
            boundaries.append(first_seq - 1)
        elif first_test.place < first_test.size:
            boundaries.append(first_test.seq)
        num_untested = (
            first_test.left_over
            if first_test.place < first_test.size
            else num_untested + first_test.size
        )
    return pd.DataFrame(
        {"user_id": outcomes["user_id"].iloc[0], "seq": np.array(boundaries, np.int64)}
    )
