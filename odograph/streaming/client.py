"""Streaming version of the device client. Each device's reports must arrive in ``seq`` order.

These steps depend on per-device ordering, and the data is skewed: one address can send a third of a batch.
A keyed state function would have to sort all of that in one task. Instead, each micro-batch is unioned
with a few state rows from earlier batches and run through the same operators as the batch jobs, which
split high-volume devices into slices. State is stored in tables versioned by batch ID, so a retried
batch starts from the same state and its writes are idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, coalesce, col, expr, lit, max_by, when

from odograph.jobs.device_client import (
    ClientSettings,
    splits_trips,
    with_client_settings,
)
from odograph.jobs.spool import Spool
from odograph.operators import cleaning, messages
from odograph.operators.cleaning import STANDARD_RULES, CleaningRules
from odograph.operators.movement import WINDOW_POINTS
from odograph.operators.ordering import group_and_sort, aggregate_over_group, row_number
from odograph.operators.segmentation import (
    configured_window,
    derived_trip_id,
    derived_trips,
    segment_trips,
)
from odograph.operators.tracks import DEVICE_KEYS, DEVICE_TRIP_KEYS
from odograph.schemas import REJECTED_REPORTS
from odograph.sources.brokers import Broker
from odograph.sources.loads import KeyedTable, LoadTable
from odograph.streaming.ingest import print_points
from odograph.workspace import cached

LIVE_POINTS_SCHEMA = """user_id long, seq long, trip_id long, lat double, lon double, altitude double, speed double,
                 epoch_s long, is_online boolean, received_at timestamp"""
TRIPS_SCHEMA = "user_id long, trip_no long, first_seq long, last_seq long, points long"


class LiveCleaner:
    """Cleans reports into ``points``. The last position of each client run is kept as state and never expires."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = STANDARD_RULES
    ):
        self.rules = rules
        self.points = LoadTable(spark, f"{folder}/points", LIVE_POINTS_SCHEMA)
        state_schema = "user_id long, trip_id long, seq long, lat double, lon double"
        self.last_positions = KeyedTable(
            spark, f"{folder}/last_positions", state_schema, DEVICE_TRIP_KEYS
        )

    def process(self, reports: DataFrame, batch_id: int) -> DataFrame:
        """Validate and deduplicate a batch of reports, then append and return the resulting points."""
        valid_df = cleaning.to_points(
            cleaning.filter_valid_reports(reports, self.rules)
        )
        state_df = self.last_positions.read(
            before=batch_id, matching=reports.select(*DEVICE_TRIP_KEYS)
        )
        combined_df = valid_df.withColumn("is_new", lit(True)).unionByName(
            state_df, allowMissingColumns=True
        )
        deduped_df = cleaning.drop_consecutive_duplicates(
            group_and_sort(combined_df, DEVICE_TRIP_KEYS, ["seq"], like=reports)
        ).rows
        points = self.points.append(deduped_df.where("is_new"), batch_id)
        last_position_aggs = (
            max_by(name, "seq").alias(name) for name in ("seq", "lat", "lon")
        )
        self.last_positions.upsert(
            points.groupBy(*DEVICE_TRIP_KEYS).agg(*last_position_aggs), batch_id
        )
        return points


class LiveSegmenter:
    """Segments cleaned points into trips and appends each trip to ``closed_trips`` in the batch that closes it.

    Per-device state holds the latest trip and a buffer of fewer than ``window`` points not yet checked for movement.
    ``window`` may be a column, provided it is constant per device.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window: int | Column = WINDOW_POINTS
    ):
        self.window = window
        self.points = LoadTable(
            spark, f"{folder}/trip_points", f"{LIVE_POINTS_SCHEMA}, trip_no long"
        )
        self.closed_trips = LoadTable(spark, f"{folder}/closed_trips", TRIPS_SCHEMA)
        buffer_type = "array<struct<seq: long, lat: double, lon: double>>"
        state_schema = (
            f"{TRIPS_SCHEMA}, closed boolean, history_start long, buffer {buffer_type}"
        )
        self.latest_trips = KeyedTable(
            spark, f"{folder}/latest_trips", state_schema, DEVICE_KEYS
        )

    def process(self, points: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the points with the same ``trip_no`` and ``trip_id`` that the batch client assigns."""
        new_points = points.withColumns(
            {"window": lit(self.window), "is_new": lit(True)}
        )
        devices = new_points.groupBy("user_id").agg(
            F.min("seq").alias("first_heard"), F.min("window").alias("window")
        )
        previous_trips = self.latest_trips.read(
            before=batch_id, matching=points.select(*DEVICE_KEYS)
        )
        with cached(devices.join(previous_trips, "user_id", "left")) as state_df:
            # Replay buffered points as offline, since they already had their chance to trigger a movement check.
            buffered_points = state_df.selectExpr(
                "user_id",
                "window",
                "inline(buffer)",
                "false AS is_online",
                "false AS is_new",
            )
            combined_df = new_points.unionByName(
                buffered_points, allowMissingColumns=True
            )
            with cached(
                _continue_trip_numbering(
                    segment_trips(combined_df, col("window"), like=points), state_df
                )
            ) as segmented_df:
                trips = _aggregate_running_trips(segmented_df.where("is_new"))
                self.closed_trips.append(trips.where("closed"), batch_id)
                latest_trips = trips.groupBy("user_id").agg(
                    *(max_by(c, "trip_no").alias(c) for c in trips.columns[1:])
                )
                self.latest_trips.upsert(
                    latest_trips.join(
                        _build_point_buffers(segmented_df), "user_id", "left"
                    ),
                    batch_id,
                )
                return self.points.append(segmented_df.where("is_new"), batch_id)


def _continue_trip_numbering(segmented_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Continue numbering from each device's latest trip. If it is still open, the batch's first trip extends it."""
    trip_offsets = state_df.selectExpr(
        "user_id",
        "nvl(history_start, first_heard) AS history_start",
        "nvl(trip_no - if(closed, 0, 1), 0) AS ended_before",
        "if(NOT closed, struct(first_seq, points), NULL) AS open_trip",
    )
    updated_cols = {
        "trip_no": expr("trip_no + ended_before"),
        "open_trip": expr("if(trip_no = 1, open_trip, NULL)"),
    }
    renumbered_df = segmented_df.join(trip_offsets, "user_id").withColumns(updated_cols)
    return renumbered_df.withColumn("trip_id", derived_trip_id("history_start"))


def _aggregate_running_trips(renumbered_df: DataFrame) -> DataFrame:
    state_aggs = (
        any_value(name).alias(name) for name in ("open_trip", "history_start")
    )
    return derived_trips(renumbered_df, *state_aggs).selectExpr(
        *(
            "user_id",
            "trip_no",
            "nvl(open_trip.first_seq, first_seq) AS first_seq",
            "last_seq",
        ),
        *("points + nvl(open_trip.points, 0) AS points", "closed", "history_start"),
    )


def _build_point_buffers(segmented_df: DataFrame) -> DataFrame:
    """Collect each device's points since its last movement check, limited to the next check's lookback window."""
    last_tested_seq = aggregate_over_group(F.max, when(col("tested"), col("seq")))
    return (
        group_and_sort(
            segmented_df.select("user_id", "seq", "lat", "lon", "tested", "window"),
            DEVICE_KEYS,
            ["seq"],
        )
        .along(
            place=row_number(),
            size=aggregate_over_group(F.sum, lit(1)),
            last_test=last_tested_seq,
        )
        .rows.where(
            "size - place < window - 1 AND (last_test IS NULL OR seq > last_test)"
        )
        .groupBy("user_id")
        .agg(expr("collect_list(struct(seq, lat, lon)) AS buffer"))
    )


class LiveClient:
    """End-to-end client: cleans reports, splits trips at stops, spools while offline and publishes when online.

    ``settings`` may be a table of device configs. Rejected reports are written to ``rejected`` with a reason. Messages
    can include the spool's ``FORWARDING_HEADERS``. With ``verbose``, every point is also printed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        broker: Broker,
        settings: ClientSettings | DataFrame,
        *,
        verbose: bool = False,
    ):
        self.broker = broker
        self.settings = settings
        self.verbose = verbose
        self.rejected = LoadTable(spark, f"{folder}/rejected", REJECTED_REPORTS)
        self.cleaner = LiveCleaner(spark, folder, cleaning.configured_rules())
        self.segmenter = (
            LiveSegmenter(spark, folder, configured_window())
            if splits_trips(settings)
            else None
        )
        self.spool = Spool(spark, f"{folder}/spool")

    def process(self, reports: DataFrame, batch_id: int) -> None:
        with cached(with_client_settings(reports, self.settings)) as configured_df:
            points = self.cleaner.process(configured_df, batch_id)
            rejected_df = cleaning.with_fix_instant(
                configured_df.join(points, ["user_id", "seq"], "left_anti")
            )
            reason = coalesce(
                cleaning.first_failed_rule(self.cleaner.rules), lit("duplicate")
            )
            self.rejected.append(rejected_df.withColumn("reason", reason), batch_id)

        if self.segmenter:
            points = self.segmenter.process(
                with_client_settings(points, self.settings), batch_id
            )
        else:
            points = points.withColumn("trip_no", lit(None).cast("long"))
        if self.verbose:
            print_points(points)
        spool_entries = with_client_settings(points, self.settings).withColumn(
            "payload", messages.point_json()
        )
        self.spool.forward(spool_entries, self.broker, batch_id)
