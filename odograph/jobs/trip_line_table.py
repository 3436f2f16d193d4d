"""A persisted table of trip lines, refreshed incrementally by rebuilding only the trips with new points."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from odograph.operators.ordering import group_and_sort
from odograph.operators.tracks import TIME_ORDER, TRIP_KEYS
from odograph.operators.trip_lines import build_trip_lines
from odograph.sources.loads import KeyedTable
from odograph.workspace import stored

_SCHEMA = """trip_id long, trip_line string, average_speed double, points long, start_ts timestamp,
              end_ts timestamp, first_written_at timestamp, last_written_at timestamp"""


class TripLineTable(KeyedTable):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCHEMA, TRIP_KEYS)

    def refresh(self, points: DataFrame, since: datetime | None = None) -> None:
        """Fully rebuild and upsert each trip with a row written at or after ``since``, or all trips if it is None.

        Changes are detected by write time rather than GPS fix time, so late-arriving points update their trip.
        """
        trips = group_and_sort(points, TRIP_KEYS, TIME_ORDER)
        if since is not None:
            trips = trips.only(
                stored(
                    points.where(col("updated_at") >= since)
                    .select(*TRIP_KEYS)
                    .distinct()
                )
            )
        audit_aggs = {
            "first_written_at": (F.min("updated_at"), F.min),
            "last_written_at": (F.max("updated_at"), F.max),
        }
        self.upsert(build_trip_lines(trips, **audit_aggs), self.versions.next_load())

    def changes(self, since: datetime) -> DataFrame:
        """Return every trip line with its ``outcome`` relative to ``since``: unchanged, inserted or updated."""
        outcome = (
            when(col("last_written_at") < since, "unchanged")
            .when(col("first_written_at") >= since, "inserted")
            .otherwise("updated")
        )
        return (
            self.read()
            .withColumn("outcome", outcome)
            .drop("first_written_at", "last_written_at")
        )
