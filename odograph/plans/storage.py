"""Point table maintenance. Each query writes to its own copy and leaves the source tables unchanged."""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from odograph.jobs import exports
from odograph.jobs.erasure import FleetStores, erase_devices
from odograph.jobs.point_table import (
    PointTable,
    read_daily_partitions,
    write_daily_partitions,
)
from odograph.jobs.trip_line_table import TripLineTable
from odograph.operators import delivery, speeds
from odograph.operators.messages import STORED_COLUMNS
from odograph.schemas import LEGACY_POINTS
from odograph.sources.loads import LoadTable
from odograph.sources.tables import read_table
from odograph.workspace import generate_temp_path, materialize_to_parquet

LAST_REFRESH = datetime(2024, 3, 11, tzinfo=UTC)


def append_with_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's messages to the point table, continuing its ids without gaps, and return the new rows."""
    appended = _copy_point_table(spark, data_dir).append_messages(
        read_table(spark, data_dir, "point_messages")
    )
    return appended.select("id", *STORED_COLUMNS)


def merge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's messages into the point table and return the inserted points."""
    inserted = _copy_point_table(spark, data_dir).merge_messages(
        read_table(spark, data_dir, "point_messages")
    )
    return inserted.select(*STORED_COLUMNS)


def migrate_legacy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy points into the current table and return daily row counts by source and overall top speed."""
    table = _copy_point_table(spark, data_dir)
    is_migrated = col("id") > table.last_id()
    quarantine = LoadTable(
        spark, generate_temp_path(spark, "legacy-quarantine"), LEGACY_POINTS
    )
    table.migrate(read_table(spark, data_dir, "legacy_points"), quarantine)
    source_counts = count_if(is_migrated).alias("legacy_rows"), count_if(
        ~is_migrated
    ).alias("current_rows")
    return speeds.daily_top_speed(table.read(), *source_counts).select(
        "dt", "legacy_rows", "current_rows", "speed_mph"
    )


def drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the point table without the duplicates caused by spool redelivery."""
    deduplicated = delivery.deduplicate_points(
        read_table(spark, data_dir, "trip_points")
    )
    return materialize_to_parquet(
        deduplicated, generate_temp_path(spark, "distinct-points")
    )


def point_table_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the point table partitioned by day and return daily data quality metrics."""
    path = generate_temp_path(spark, "points-by-day")
    write_daily_partitions(read_table(spark, data_dir, "trip_points"), path)
    return delivery.daily_data_quality(read_daily_partitions(spark, path))


def refresh_trip_lines(
    spark: SparkSession, data_dir: str, since: datetime = LAST_REFRESH
) -> DataFrame:
    """Build the trip lines as of ``since``, refresh them incrementally and return each with its change status."""
    points = read_table(spark, data_dir, "trip_points")
    table = TripLineTable(spark, generate_temp_path(spark, "trip-lines"))
    table.refresh(points.where(col("updated_at") < since))
    table.refresh(points, since)
    return table.changes(since)


def ordered_point_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all points as CSV, globally sorted by timestamp, and read them back."""
    output_dir = generate_temp_path(spark, "points-csv")
    exports.export_points_csv(read_table(spark, data_dir, "trip_points"), output_dir)
    return exports.read_points_csv(spark, output_dir)


def export_daily_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one GeoJSON map per device and day."""
    return exports.export_daily_maps(
        read_table(spark, data_dir, "trip_points"),
        generate_temp_path(spark, "daily-maps"),
    )


def export_masked_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export routes for sharing, masking segments near any of the vehicle's trip start or end locations."""
    return exports.export_masked_routes(
        read_table(spark, data_dir, "trip_points"),
        generate_temp_path(spark, "masked-routes"),
    )


def erase_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the point, spool, trip and daily stores, apply erasure requests and summarise the remaining data."""
    stores = FleetStores.at(spark, generate_temp_path(spark, "stores"))
    points = stores.points.append(read_table(spark, data_dir, "trip_points"))
    stores.spool.append(read_table(spark, data_dir, "spool_entries"))
    stores.trips.refresh(points)
    stores.days.refresh(points)
    erase_devices(stores, read_table(spark, data_dir, "erasure_requests"))

    def select_summary(
        store_name: str, df: DataFrame, key_col: str, count_col: str, *metric_cols: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{store_name}' AS store",
            f"string({key_col}) AS item",
            f"{count_col} AS row_count",
            *metric_cols,
        )

    summaries = (
        select_summary(
            "points",
            stores.points.read().groupBy("user_id").count(),
            "user_id",
            "count",
        ),
        select_summary(
            "spool",
            stores.spool.entries().groupBy("user_id").count(),
            "user_id",
            "count",
        ),
        select_summary(
            "trips", stores.trips.read(), "trip_id", "points", "average_speed"
        ),
        select_summary("days", stores.days.read(), "dt", "points", "speed_mph"),
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summaries)


def _copy_point_table(spark: SparkSession, data_dir: str) -> PointTable:
    table = PointTable(spark, generate_temp_path(spark, "points"))
    table.append(read_table(spark, data_dir, "trip_points"))
    return table
