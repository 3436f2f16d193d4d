"""Trip event detection: stops, speeding, harsh manoeuvres and area visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    min_by,
    negative,
    struct,
    try_divide,
    when,
)

from odograph.functions.numbers import MAX_PLAUSIBLE_SPEED, MOVING_SPEED, mph
from odograph.functions.positions import Polygon, inside_polygon
from odograph.functions.times import seconds_between
from odograph.operators.ordering import previous
from odograph.operators.tracks import (
    DEVICE_TRIP_KEYS,
    runs,
    step_seconds,
    tracks,
    with_steps,
)

SPEED_LIMIT_MPH = 70
HARSH_ACCELERATION = 3


def trip_stops(points: DataFrame, min_duration_s: float = 30) -> DataFrame:
    """Return the location and time range of each stop lasting at least ``min_duration_s`` within a trip."""
    is_stationary = (col("speed") >= 0) & (col("speed") < MOVING_SPEED)
    start_position = [min_by(name, "ts").alias(name) for name in ("lat", "lon")]
    return _aggregate_sustained_runs(
        runs(tracks(points), is_stationary), min_duration_s, *start_position
    )


def speeding_episodes(
    points: DataFrame,
    limit_mph: float = SPEED_LIMIT_MPH,
    min_duration_s: float = 10,
    max_gap_s: float = 10,
) -> DataFrame:
    """Return sustained periods above the speed limit, each with its top speed and where it was reached."""
    speed_mph = mph(col("speed"))
    episodes = runs(
        tracks(points), speed_mph > limit_mph, unbroken=step_seconds() <= max_gap_s
    )
    peak = min_by(
        struct(speed_mph.alias("top_speed_mph"), "lat", "lon"),
        struct(negative("speed"), "ts"),
    )
    return (
        _aggregate_sustained_runs(episodes, min_duration_s, peak.alias("peak"))
        .select("*", "peak.*")
        .drop("peak")
    )


def acceleration(min_speed: float = 0, max_gap_s: float = 5) -> Column:
    """Return acceleration from ``prev_speed`` in m/s^2; null unless both readings are plausible and close in time."""
    is_plausible = [
        col(name).between(min_speed, MAX_PLAUSIBLE_SPEED)
        for name in ("prev_speed", "speed")
    ]
    accel = try_divide(col("speed") - col("prev_speed"), step_seconds())
    return when(
        is_plausible[0] & is_plausible[1] & (step_seconds() <= max_gap_s), accel
    )


def harsh_speed_changes(
    points: DataFrame, threshold: float = HARSH_ACCELERATION
) -> DataFrame:
    """Return braking and acceleration events of at least ``threshold`` m/s^2."""
    accel = _rounded_acceleration()
    kind = when(accel > 0, "acceleration").otherwise("braking")
    harsh_events = (
        tracks(points)
        .along(prev_speed=previous("speed"))
        .rows.where(F.abs(accel) >= threshold)
    )
    return harsh_events.select(
        "id",
        "trip_id",
        "ts",
        "lat",
        "lon",
        kind.alias("kind"),
        accel.alias("acceleration"),
    )


def safety_scorecard(
    points: DataFrame,
    limit_mph: float = SPEED_LIMIT_MPH,
    threshold: float = HARSH_ACCELERATION,
) -> DataFrame:
    """Report harsh manoeuvres and speeding against distance per device, so high-mileage vehicles compare fairly.

    Steps to and from position spikes add no distance, and the rate uses a minimum distance of one kilometre.
    """
    accel = _rounded_acceleration()
    valid_step_m = when(
        col("step_m") <= step_seconds() * MAX_PLAUSIBLE_SPEED, col("step_m")
    ).otherwise(0.0)
    return (
        with_steps(tracks(points, DEVICE_TRIP_KEYS), prev_speed=previous("speed"))
        .rows.groupBy("user_id")
        .agg(
            count_if(isnull("prev_ts")).alias("trips"),
            F.sum(valid_step_m).alias("distance_m"),
            F.sum(
                when(mph(col("speed")) > limit_mph, valid_step_m).otherwise(0.0)
            ).alias("speeding_m"),
            count_if(accel <= -threshold).alias("harsh_brakings"),
            count_if(accel >= threshold).alias("harsh_accelerations"),
        )
        .selectExpr(
            "*",
            "1e5 * (harsh_brakings + harsh_accelerations) / greatest(distance_m, 1e3) AS harsh_per_100_km",
        )
    )


def area_visits(points: DataFrame, area: Polygon) -> DataFrame:
    """Return one row per visit of a trip to ``area``. ``left_at`` is null if the track ends inside it."""
    return (
        runs(tracks(points), inside_polygon(area))
        .groupBy("trip_id", col("run_start").alias("entered_at"))
        .agg(
            F.max(when(col("in_run"), col("ts"))).alias("last_inside_at"),
            F.max(when(~col("in_run"), col("ts"))).alias("left_at"),
            count_if("in_run").alias("points"),
        )
    )


def _rounded_acceleration() -> Column:
    """Round the acceleration so floating-point error does not exclude readings exactly at a threshold."""
    return F.round(acceleration(), 6)


def _aggregate_sustained_runs(
    run_rows: DataFrame, min_duration_s: float, *extra_aggs: Column
) -> DataFrame:
    return (
        run_rows.where("in_run")
        .groupBy("trip_id", col("run_start").alias("start_ts"))
        .agg(F.max("ts").alias("end_ts"), count("*").alias("points"), *extra_aggs)
        .where(seconds_between("start_ts", "end_ts") >= min_duration_s)
    )
