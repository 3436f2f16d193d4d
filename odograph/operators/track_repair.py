"""Gap detection, outlier detection, resampling and smoothing for tracks."""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    any_value,
    broadcast,
    col,
    explode,
    lag,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from odograph.functions.numbers import MAX_PLAUSIBLE_SPEED
from odograph.functions.positions import wrap_longitude
from odograph.functions.times import MICROS_PER_SECOND
from odograph.operators.ordering import (
    SLICE_COL,
    Arrays,
    OrderedGroups,
    lead_value,
    previous,
)
from odograph.operators.tracks import step_seconds, tracks, with_steps
from odograph.workspace import checkpoint_dataframe

# Kalman filter state carried from one point to the next.
_KALMAN_STATE_COLUMNS = ("smooth_lat", "smooth_lon", "variance")
_KALMAN_STATE_DDL = ", ".join(f"{name} double" for name in _KALMAN_STATE_COLUMNS)


def signal_gaps(points: DataFrame, longer_than_s: float = 30) -> DataFrame:
    """Return the signal gaps in each trip, with the last position before each gap and the distance across it."""
    gaps = with_steps(tracks(points)).rows.where(step_seconds() > longer_than_s)
    return gaps.select(
        "trip_id",
        col("prev_ts").alias("gap_start"),
        col("ts").alias("gap_end"),
        step_seconds().alias("gap_s"),
        col("prev_lat").alias("lat"),
        col("prev_lon").alias("lon"),
        col("step_m").alias("gap_m"),
    )


def position_spikes(
    points: DataFrame, max_speed: float = MAX_PLAUSIBLE_SPEED
) -> DataFrame:
    """Return outlier fixes whose implied inbound and outbound speeds both exceed ``max_speed``."""
    return (
        with_steps(tracks(points))
        .with_columns(speed_in=try_divide("step_m", step_seconds()))
        .along(speed_out=lead_value("speed_in"))
        .rows.where((col("speed_in") > max_speed) & (col("speed_out") > max_speed))
        .select("id", "trip_id", "ts", "lat", "lon", "speed_in", "speed_out")
    )


def resample(
    points: DataFrame, interval_s: int = 10, max_gap_s: float = 60
) -> DataFrame:
    """Resample positions and speeds onto a fixed time grid, interpolating across steps of at most ``max_gap_s``."""
    interval_us = interval_s * MICROS_PER_SECOND
    current_us = unix_micros("ts")
    prev_us = unix_micros("prev_ts")
    # Each point emits the grid times in (prev_ts, ts]. After a gap, it can only emit its own timestamp.
    lower_bound_us = when(step_seconds() <= max_gap_s, prev_us).otherwise(
        current_us - 1
    )
    first_tick = lower_bound_us - pmod(lower_bound_us, lit(interval_us)) + interval_us
    is_interpolated = col("tick") != current_us
    weight = try_divide(col("tick") - prev_us, current_us - prev_us)

    def interpolate(name: str, wrap=lambda value: value) -> Column:
        start = col(f"prev_{name}").cast("double")
        end = col(name).cast("double")
        return (
            when(is_interpolated, wrap(start + wrap(end - start) * weight))
            .otherwise(end)
            .alias(name)
        )

    return (
        tracks(points)
        .along(
            prev_lat=previous("lat"),
            prev_lon=previous("lon"),
            prev_speed=previous("speed"),
        )
        .rows.where(first_tick <= current_us)
        .withColumn("tick", explode(sequence(first_tick, current_us, lit(interval_us))))
        .select(
            "trip_id",
            timestamp_micros("tick").alias("ts"),
            interpolate("lat"),
            interpolate("lon", wrap_longitude),
            interpolate("speed"),
            is_interpolated.alias("interpolated"),
        )
    )


def smooth(
    points: DataFrame, fix_variance: float = 25, variance_per_s: float = 9
) -> DataFrame:
    """Smooth receiver jitter with a Kalman filter that models the position as a random walk.

    ``fix_variance`` is the measurement noise and ``variance_per_s`` is the process noise per second,
    both in square metres.
    """

    def run_filter(slices: OrderedGroups) -> OrderedGroups:
        initial_state_columns = {
            f"entry_{name}": col(f"entry.{name}") for name in _KALMAN_STATE_COLUMNS
        }
        return slices.with_columns(**initial_state_columns).scan(
            partial(
                _apply_kalman_filter,
                fix_variance=fix_variance,
                variance_per_s=variance_per_s,
            ),
            reads=["step_s", "lat", "lon", *initial_state_columns],
            adds=_KALMAN_STATE_DDL,
        )

    track = tracks(points.select("id", "trip_id", "ts", "lat", "lon")).with_columns(
        step_s=step_seconds(),
        lat=col("lat").cast("double"),
        lon=col("lon").cast("double"),
    )
    track = (
        track.drop("prev_ts")
        .settled()
        .with_columns(entry=lit(None).cast(f"struct<{_KALMAN_STATE_DDL}>"))
    )
    if track.is_cut:
        track = _join_initial_states(
            track, _compute_initial_states(track, run_filter), "left"
        )
    return run_filter(track).rows.select("id", "trip_id", "ts", *_KALMAN_STATE_COLUMNS)


def _compute_initial_states(
    track: OrderedGroups, run_filter: Callable[[OrderedGroups], OrderedGroups]
) -> DataFrame:
    """Compute the exact initial filter state (``entry``) for each slice of the long tracks.

    All slices run in parallel. Each then takes the previous slice's final state and reruns if its initial state
    changed. The effect of the initial state usually decays within one slice, in which case two passes suffice.
    """
    keys = track.slice_keys

    def compute_slice_states(slices: OrderedGroups) -> DataFrame:
        final_state = max_by(struct(*_KALMAN_STATE_COLUMNS), "ts").alias("exit")
        return (
            run_filter(slices)
            .cut_rows.groupBy(*keys)
            .agg(any_value("entry").alias("entry"), final_state)
        )

    prev_final_state = lag("exit").over(
        Window.partitionBy(*track.keys).orderBy(SLICE_COL)
    )
    states = compute_slice_states(track)
    while True:
        states = checkpoint_dataframe(states.withColumn("handed_on", prev_final_state))
        stale = states.where("NOT entry <=> handed_on").select(
            *keys, col("handed_on").alias("entry")
        )
        if stale.isEmpty():
            return states.select(*keys, "entry")
        unchanged = states.where("entry <=> handed_on").drop("handed_on")
        states = unchanged.unionByName(
            compute_slice_states(_join_initial_states(track, stale, "inner"))
        )


def _join_initial_states(
    track: OrderedGroups, initial_states: DataFrame, how: str
) -> OrderedGroups:
    """Join each slice to its initial state. The broadcast side has one row per slice, bounded by ``MAX_CUTS``."""
    return track.drop("entry").transform(
        lambda df: df.join(broadcast(initial_states), list(track.slice_keys), how)
    )


def _apply_kalman_filter(
    points: Arrays, state: tuple | None, fix_variance: float, variance_per_s: float
) -> tuple[np.ndarray, tuple]:
    lat, lon, variance = state or (
        float(points[f"entry_{name}"][0]) for name in _KALMAN_STATE_COLUMNS
    )
    fixes = zip(
        points["step_s"].tolist(),
        points["lat"].tolist(),
        points["lon"].tolist(),
        strict=True,
    )
    estimates = []
    if math.isnan(variance):
        _, lat, lon, variance = *next(fixes), fix_variance
        estimates.append((lat, lon, variance))
    for step_s, fix_lat, fix_lon in fixes:
        variance += variance_per_s * step_s
        gain = variance / (variance + fix_variance)
        lat += gain * (fix_lat - lat)
        lon = math.remainder(lon + gain * math.remainder(fix_lon - lon, 360), 360)
        variance *= 1 - gain
        estimates.append((lat, lon, variance))
    return np.array(estimates).T, (lat, lon, variance)
