"""Erase a device's data from the point table and all derived tables at its owner's request."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from odograph.functions.times import utc_date
from odograph.jobs.point_table import PointTable
from odograph.jobs.spool import Spool
from odograph.jobs.trip_line_table import TripLineTable
from odograph.operators import joins, speeds
from odograph.sources.loads import KeyedTable
from odograph.workspace import cached, stored


class DailyStatsTable(KeyedTable):
    """Point count and maximum speed per UTC day."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "dt date, speed_mph double, points long", ["dt"])

    def refresh(self, points: DataFrame) -> None:
        """Upsert the stats for each day in ``points``, which must contain all points for those days."""
        self.upsert(
            speeds.daily_top_speed(points, count("*").alias("points")),
            self.versions.next_load(),
        )


@dataclass(frozen=True)
class FleetStores:
    """The tables that contain device data or data derived from it."""

    points: PointTable
    spool: Spool
    trips: TripLineTable
    days: DailyStatsTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Self:
        store_classes = {
            "points": PointTable,
            "spool": Spool,
            "trips": TripLineTable,
            "days": DailyStatsTable,
        }
        return cls(
            **{
                name: store_cls(spark, f"{folder}/{name}")
                for name, store_cls in store_classes.items()
            }
        )


def erase_devices(stores: FleetStores, requests: DataFrame) -> list[str]:
    """Erase the devices in ``requests`` from all stores, including older versions, and recompute derived data.

    Only loads containing an erased row are rewritten. The point table is processed last because it identifies the
    trips and days to recompute. This makes erasure idempotent: an interrupted run can be completed by rerunning it.

    Superseded directories are deleted only if these store instances wrote them, since the library never deletes
    anything it did not write in the same run. The remaining paths are returned. They are no longer read, but still
    contain erased data, so the erasure is not complete until their owner deletes them.
    """
    device_ids = stored(requests.select("user_id").dropna().distinct())
    points = stores.points.read().withColumn("dt", utc_date("ts"))
    remaining_points = points.join(device_ids, "user_id", "left_anti")
    for derived_table in (stores.trips, stores.days):
        # Cache rather than materialize, to avoid writing another file that references the erased trips.
        with cached(
            joins.filter_by_keys(points, device_ids)
            .select(*derived_table.keys)
            .distinct()
        ) as affected_keys:
            if not affected_keys.isEmpty():
                derived_table.versions.erase(affected_keys)
                derived_table.refresh(
                    remaining_points.join(
                        affected_keys, derived_table.keys, "left_semi"
                    )
                )

    spool = stores.spool
    device_tables = [
        spool.table,
        spool.drained.versions,
        spool.forwarded.versions,
        stores.points,
    ]
    for table in device_tables:
        table.erase(device_ids)
    return [
        path
        for table in (*device_tables, stores.trips.versions, stores.days.versions)
        for path in table.purge()
    ]
