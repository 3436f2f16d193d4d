"""Tables updated incrementally from streams. Points are never dropped for arriving late."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    size,
    struct,
    timestamp_seconds,
)

from odograph.functions.geodesy import geodesic_m
from odograph.functions.positions import has_position
from odograph.operators import messages, speeds
from odograph.operators.areas import AreaIndex
from odograph.operators.tracks import DEVICE_TRIP_KEYS, TRIP_KEYS
from odograph.sources.loads import KeyedTable
from odograph.streaming.live_tracks import LiveTracks
from odograph.workspace import cached


def latest_positions(topic: DataFrame) -> DataFrame:
    """Return a streaming aggregate of each device's latest position by event time."""
    latest_fix = F.max(
        struct("epoch_s", *messages.MESSAGE_POSITION, "trip_id", "lat", "lon", "speed")
    )
    return (
        messages.decode_points(topic)
        .where(messages.has_storable_time() & has_position())
        .groupBy("user_id")
        .agg(latest_fix.alias("fix"))
        .selectExpr(
            "user_id",
            "fix.trip_id",
            "fix.lat",
            "fix.lon",
            "fix.speed",
            "timestamp_seconds(fix.epoch_s) AS ts",
        )
    )


def daily_top_speed(topic: DataFrame) -> DataFrame:
    """Return a streaming aggregate of the top speed per day. State is only one row per day, so it is never evicted."""
    points = messages.to_trip_rows(messages.decode_points(topic))
    return speeds.daily_top_speed(points, count("*").alias("messages"))


class TripProgress:
    """Maintains each trip's point count, time range and distance in ``trips`` from rows of the point table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tracks = LiveTracks(
            spark, folder, TRIP_KEYS, "id long, lat decimal(11, 8), lon decimal(11, 8)"
        )
        progress_schema = "trip_id long, points long, start_ts timestamp, end_ts timestamp, distance_m double"
        self.trips = KeyedTable(spark, f"{folder}/trips", progress_schema, TRIP_KEYS)

    def process(self, points: DataFrame, batch_id: int) -> None:
        def step_distance_m(fix_col: str) -> Column:
            coord_cols = (
                f"{endpoint}.{name}"
                for endpoint in (f"{fix_col}_before", fix_col)
                for name in ("lat", "lon")
            )
            return coalesce(geodesic_m(*coord_cols), lit(0.0))

        with self.tracks.extended(
            points.where(has_position()), batch_id
        ) as changed_steps:
            deltas = changed_steps.select(
                "trip_id",
                isnull("old_fix").cast("long").alias("points"),
                *(col("ts").alias(name) for name in ("start_ts", "end_ts")),
                (step_distance_m("fix") - step_distance_m("old_fix")).alias(
                    "distance_m"
                ),
            )
            state_df = self.trips.read(
                before=batch_id, matching=changed_steps.select(*TRIP_KEYS)
            )
            agg_fns = {
                "points": F.sum,
                "start_ts": F.min,
                "end_ts": F.max,
                "distance_m": F.sum,
            }
            progress = (
                deltas.unionByName(state_df)
                .groupBy(*TRIP_KEYS)
                .agg(*(fn(c).alias(c) for c, fn in agg_fns.items()))
            )
            self.trips.upsert(progress, batch_id)


class AreaAlerts:
    """Maintains geofence entry and exit alerts from batches of messages.

    A late point becomes the next point's predecessor, so the next point's alerts are corrected or retracted.
    """

    def __init__(self, spark: SparkSession, folder: str, areas: DataFrame):
        self.areas = AreaIndex.of(areas)
        fix_schema = "msg_partition int, msg_offset long, lat double, lon double, areas array<long>"
        self.tracks = LiveTracks(spark, folder, DEVICE_TRIP_KEYS, fix_schema)
        crossing_schema = """user_id long, trip_id long, ts timestamp, lat double, lon double,
                      alerts array<struct<area_id: long, kind: string>>"""
        self.crossings = KeyedTable(
            spark, f"{folder}/crossings", crossing_schema, [*DEVICE_TRIP_KEYS, "ts"]
        )

    def process(self, topic: DataFrame, batch_id: int) -> None:
        def build_alerts(fix_col: str) -> Column:
            current = f"{fix_col}.areas"
            previous = f"{fix_col}_before.areas"
            entries_sql = f"transform(array_except({current}, {previous}), area -> struct(area AS area_id, 'enter' AS kind))"
            exits_sql = f"transform(array_except({previous}, {current}), area -> struct(area AS area_id, 'leave' AS kind))"
            return expr(f"nvl(concat({entries_sql}, {exits_sql}), array())")

        valid_df = messages.decode_points(topic).where(
            messages.has_storable_time() & has_position()
        )
        event_time = timestamp_seconds("epoch_s").alias("ts")
        with (
            cached(
                valid_df.select(
                    *DEVICE_TRIP_KEYS,
                    event_time,
                    *messages.MESSAGE_POSITION,
                    "lat",
                    "lon",
                )
            ) as points,
            self.tracks.extended(self.areas.locate(points), batch_id) as changed_steps,
        ):
            alert_steps = changed_steps.where(
                size(build_alerts("fix")) + size(build_alerts("old_fix")) > 0
            )
            crossings = alert_steps.select(
                *DEVICE_TRIP_KEYS,
                "ts",
                "fix.lat",
                "fix.lon",
                build_alerts("fix").alias("alerts"),
            )
            self.crossings.upsert(crossings, batch_id)

    def read(self) -> DataFrame:
        """Return the current alerts, with corrections and retractions applied."""
        alerts = self.crossings.read().select("*", inline("alerts"))
        return alerts.select("area_id", *DEVICE_TRIP_KEYS, "ts", "kind", "lat", "lon")
