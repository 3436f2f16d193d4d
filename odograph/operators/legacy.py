"""Support for the legacy point table, which has ``lng`` for longitude, string timestamps and no ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, trim, unix_seconds

from odograph.functions.positions import non_zero
from odograph.functions.times import parse_iso
from odograph.operators.messages import STORED_COLUMNS, cast_to_storage_types
from odograph.operators.parsing import with_columns_no_pushdown

UNKNOWN_ID = -1


def with_parsed_time(points: DataFrame) -> DataFrame:
    """Parse a string ``ts`` into a timestamp, or null if invalid. The current table is returned unchanged."""
    if dict(points.dtypes)["ts"] != "string":
        return points
    return with_columns_no_pushdown(points, ts=parse_iso(trim("ts")))


def filter_valid_timestamps(points: DataFrame) -> DataFrame:
    """Return the rows of the legacy or current table that have a valid timestamp."""
    return with_parsed_time(points).where(isnotnull("ts"))


def filter_invalid_timestamps(legacy_points: DataFrame) -> DataFrame:
    """Return the unmodified legacy rows whose timestamp is missing or cannot be parsed."""
    return legacy_points.where(isnull(parse_iso(trim("ts"))))


def valid_points(points: DataFrame) -> DataFrame:
    """Select position, speed and timestamp from legacy or current rows where both coordinates are non-zero."""
    lon_col = "lng" if "lng" in points.columns else "lon"
    return with_parsed_time(points.where(non_zero("lat", lon_col))).select(
        "lat", lon_col, "speed", "ts"
    )


def to_current_schema(legacy_points: DataFrame) -> DataFrame:
    """Convert the legacy rows that have a valid timestamp to the current schema."""
    points = filter_valid_timestamps(legacy_points).select(
        lit(UNKNOWN_ID).cast("long").alias("trip_id"),
        lit(UNKNOWN_ID).cast("long").alias("user_id"),
        "lat",
        col("lng").alias("lon"),
        lit(None).cast("double").alias("altitude"),
        "speed",
        unix_seconds("ts").alias("epoch_s"),
    )
    return cast_to_storage_types(points).select(*STORED_COLUMNS)
