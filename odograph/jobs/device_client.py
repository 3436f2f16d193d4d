"""Fleet-wide batch device client: clean reports, segment trips at stops, then spool and publish the points."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from odograph.jobs.spool import Spool, as_messages
from odograph.operators import cleaning, messages
from odograph.operators.cleaning import CONFIG_DEFAULTS, POINT_FIELDS
from odograph.operators.movement import WINDOW_POINTS, validate_window
from odograph.operators.segmentation import configured_window, segment_trips
from odograph.schemas import REJECTED_REPORTS
from odograph.sources.brokers import Broker
from odograph.sources.loads import LoadTable
from odograph.workspace import cached

CLIENT_HEADERS = "seq long, trip_no long"


@dataclass(frozen=True)
class ClientSettings:
    """Fleet-wide settings, with defaults for a standard device. If ``window`` is None, points keep their trip ids."""

    topic: str
    max_drift_s: float = 5.0
    filter_empty: bool = True
    window: int | None = WINDOW_POINTS

    def __post_init__(self):
        if not self.topic:
            raise ValueError("the client needs a topic")
        if self.window is not None:
            validate_window(self.window)


def with_client_settings(
    reports: DataFrame, settings: ClientSettings | DataFrame
) -> DataFrame:
    """Add the ``CONFIG_DEFAULTS`` columns from either fleet-wide settings or a per-device config table."""
    if isinstance(settings, DataFrame):
        return cleaning.with_settings(reports, settings, *CONFIG_DEFAULTS)
    return reports.withColumns(
        {
            "max_drift_s": lit(settings.max_drift_s),
            "filter_empty_records": lit(settings.filter_empty),
            "shutdown_timer_s": lit(settings.window).cast("int"),
            "topic": lit(settings.topic),
        }
    )


def splits_trips(settings: ClientSettings | DataFrame) -> bool:
    return isinstance(settings, DataFrame) or settings.window is not None


class DeviceClient:
    """Publishes valid reports through ``spool`` and writes the rest to ``rejected`` with a rejection reason.

    ``settings`` may be a device config table. Points spooled by a failed run are sent by the next run or drain.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        broker: Broker,
        settings: ClientSettings | DataFrame,
    ):
        self.broker, self.settings = broker, settings
        self.rejected = LoadTable(spark, f"{folder}/rejected", REJECTED_REPORTS)
        self.spool = Spool(spark, f"{folder}/spool")

    def run(self, reports: DataFrame) -> int:
        """Spool valid points, publish all pending entries, clear the spool and return the number of messages sent.

        Messages may include ``CLIENT_HEADERS``.
        """
        configured_df = with_client_settings(reports, self.settings)
        with cached(
            cleaning.with_rejection_reason(configured_df, cleaning.configured_rules())
        ) as flagged_df:
            self.rejected.append(flagged_df.where("reason IS NOT NULL"))
            points = cleaning.to_points(
                cleaning.fill_defaults(flagged_df.where("reason IS NULL"))
            )
            trip_points = self._in_trips(
                points.select(*POINT_FIELDS, "is_online", "shutdown_timer_s")
            )
            self.spool.append(trip_points.withColumn("payload", messages.point_json()))

        next_load = self.spool.table.next_load()
        pending_df = self.spool.entries(before=next_load)
        num_sent = self.broker.publish(
            as_messages(with_client_settings(pending_df, self.settings)),
            ["user_id", "seq"],
        )
        self.spool.clear(pending_df, before=next_load)
        return num_sent

    def _in_trips(self, points: DataFrame) -> DataFrame:
        if not splits_trips(self.settings):
            return points
        return segment_trips(points, configured_window()).withColumn(
            "trip_id", col("new_trip_id")
        )
