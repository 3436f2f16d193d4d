"""Fleet logbook reports: trips, mileage, parking, last known positions and hourly usage."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from odograph.functions.geodesy import geodesic_m
from odograph.functions.numbers import MOVING_SPEED, mph
from odograph.functions.positions import has_position
from odograph.functions.times import seconds_between, utc_date, utc_hour, utc_weekday
from odograph.operators.ordering import (
    lead_value,
    last_non_null,
    group_and_sort,
    running_sum,
)
from odograph.operators.tracks import (
    DEVICE_KEYS,
    DEVICE_TRIP_KEYS,
    deduplicate_by_timestamp,
    track_endpoints,
    tracks,
    with_steps,
)
from odograph.workspace import checkpoint_dataframe

ROLLUP_ALL = -1


def trip_summary(points: DataFrame) -> DataFrame:
    """Compute distance, duration, mean and top speed and elevation gain for each trip."""
    altitude = when(col("altitude") != 0, col("altitude"))
    steps = with_steps(
        tracks(points), prev_altitude=last_non_null(altitude, before=True)
    ).rows
    trips = steps.groupBy("trip_id").agg(
        count("*").alias("points"),
        F.min("ts").alias("start_ts"),
        seconds_between(F.min("ts"), F.max("ts")).alias("duration_s"),
        F.sum(coalesce("step_m", lit(0.0))).alias("distance_m"),
        mph(F.max("speed")).alias("top_speed_mph"),
        F.sum(greatest(altitude - col("prev_altitude"), lit(0.0))).alias("climb_m"),
        *(min_by(name, "ts").alias(f"start_{name}") for name in ("lat", "lon")),
        *(max_by(name, "ts").alias(f"end_{name}") for name in ("lat", "lon")),
    )
    return trips.select(
        *("trip_id", "points", "start_ts", "duration_s", "distance_m"),
        geodesic_m("start_lat", "start_lon", "end_lat", "end_lon").alias("direct_m"),
        try_divide("distance_m", "duration_s").alias("mean_speed"),
        *("top_speed_mph", "climb_m"),
    )


def daily_mileage(points: DataFrame) -> DataFrame:
    """Compute each device's distance and odometer in metres per UTC day. A step counts towards the day it ends."""
    daily_totals = (
        with_steps(tracks(points, DEVICE_TRIP_KEYS))
        .rows.groupBy(*DEVICE_TRIP_KEYS, utc_date("ts").alias("dt"))
        .agg(F.sum(coalesce("step_m", lit(0.0))).alias("distance_m"))
        .groupBy("user_id", "dt")
        .agg(count("*").alias("trips"), F.sum("distance_m").alias("distance_m"))
    )
    return daily_totals.withColumn(
        "odometer_m", F.sum("distance_m").over(_device_day_window())
    )


def parking_periods(points: DataFrame) -> DataFrame:
    """Return the duration, location and unrecorded displacement of each gap between a device's consecutive trips."""
    return parking_periods_from_ends(checkpoint_dataframe(track_endpoints(points)))


def parking_periods_from_ends(endpoints: DataFrame) -> DataFrame:
    """Compute ``parking_periods`` from precomputed ``track_endpoints``."""
    trips = group_and_sort(endpoints, DEVICE_KEYS, ["start_ts", "trip_id"])
    next_trip_cols = {
        f"next_{name}": lead_value(name)
        for name in ("trip_id", "start_ts", "start_lat", "start_lon")
    }
    return (
        trips.along(**next_trip_cols)
        .rows.where(isnotnull("next_trip_id"))
        .select(
            *DEVICE_TRIP_KEYS,
            "next_trip_id",
            col("end_ts").alias("parked_at"),
            col("end_lat").alias("lat"),
            col("end_lon").alias("lon"),
            seconds_between("end_ts", "next_start_ts").alias("parked_s"),
            geodesic_m("end_lat", "end_lon", "next_start_lat", "next_start_lon").alias(
                "moved_m"
            ),
        )
    )


def overlapping_trips(points: DataFrame) -> DataFrame:
    """Find trips that overlap in time with others from the same device address, which indicates cloned devices.

    Avoids a self-join by using a sweep line with running counts of started and finished trips.
    A trip overlaps the other trips started by its end, minus those finished before its start.
    """
    intervals = points.groupBy(*DEVICE_TRIP_KEYS).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts")
    )
    # Events with equal timestamps sort as start, query, end, so intervals that share an endpoint overlap.
    start_event, query_event, end_event = 0, 1, 2
    events = intervals.selectExpr(
        "*",
        f"stack(3, start_ts, {start_event}, start_ts, {query_event}, end_ts, {end_event}) AS (instant, event)",
    )
    event = col("event")
    running_counts = group_and_sort(
        checkpoint_dataframe(events), DEVICE_KEYS, ["instant", "event", "trip_id"]
    ).along(
        begun=running_sum((event == start_event).cast("long")),
        finished=running_sum((event == end_event).cast("long")),
    )
    finished_before_start = F.min("finished")
    return (
        running_counts.rows.where(event != start_event)
        .groupBy(*DEVICE_TRIP_KEYS, "start_ts", "end_ts")
        .agg(
            (F.max("begun") - finished_before_start - 1).alias("overlap_count"),
            (F.min("begun") - finished_before_start).alias("running_at_start"),
        )
        .where("overlap_count > 0")
    )


def daily_last_positions(points: DataFrame) -> DataFrame:
    """Return each device's end-of-day position, forward-filled over the days on which the fleet recorded positions."""
    last_positions = checkpoint_dataframe(
        points.where(has_position())
        .groupBy("user_id", utc_date("ts").alias("dt"))
        .agg(F.max(struct("ts", "id", "trip_id", "lat", "lon")).alias("fix"))
        .select("user_id", "dt", "fix.*")
    )
    # Safe to collect to the driver: one integer per day, regardless of fleet size.
    active_days = lit(last_positions.agg(collect_set(unix_date("dt"))).first()[0]).cast(
        "array<int>"
    )
    valid_from = unix_date("dt")
    valid_until = unix_date("next_dt")
    fill_days = F.filter(
        active_days,
        lambda day: (day >= valid_from) & coalesce(day < valid_until, lit(True)),
    )
    return (
        last_positions.withColumn("next_dt", lead("dt").over(_device_day_window()))
        .withColumn("day", explode(fill_days))
        .select(
            "user_id",
            date_from_unix_date("day").alias("dt"),
            *("trip_id", "ts", "lat", "lon"),
            (col("day") - valid_from).alias("days_silent"),
        )
    )


def fleet_usage_by_hour(points: DataFrame) -> DataFrame:
    """Aggregate fleet usage by UTC weekday and hour. Subtotals and the grand total use -1 for "all"."""
    dimensions = ("weekday_no", "hour_no")
    hourly_trip_stats = (
        deduplicate_by_timestamp(points, DEVICE_TRIP_KEYS)
        .groupBy(
            utc_weekday("ts").alias("weekday_no"),
            utc_hour("ts").alias("hour_no"),
            *DEVICE_TRIP_KEYS,
        )
        .agg(
            count("*").alias("points"),
            count_if(col("speed") >= MOVING_SPEED).alias("moving_points"),
            F.sum("speed").alias("speed_sum"),
            count("speed").alias("speeds"),
        )
    )
    usage = hourly_trip_stats.cube(*dimensions).agg(
        F.sum("points").alias("points"),
        count_distinct("trip_id").alias("trips"),
        count_distinct("user_id").alias("devices"),
        F.sum("moving_points").alias("moving_points"),
        try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("average_speed"),
    )
    return usage.fillna(ROLLUP_ALL, dimensions)


def _device_day_window() -> WindowSpec:
    """Return a per-device window ordered by date. Partitions stay small because they have one row per day."""
    return Window.partitionBy("user_id").orderBy("dt")
