"""Exports for tools outside Spark. The output directory must not already exist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from odograph.operators.masking import masked_routes
from odograph.operators.ordering import with_global_row_number
from odograph.operators.tracks import TIME_ORDER
from odograph.operators.trip_lines import daily_maps
from odograph.schemas import TRIP_POINTS
from odograph.sources.files import write_text_files
from odograph.workspace import checkpoint_dataframe, stored

EXPORTED_POINTS = StructType([StructField("row_no", LongType()), *TRIP_POINTS[:-1]])


def export_points_csv(points: DataFrame, output_dir: str) -> None:
    """Write all points as CSV, sorted by time across files in filename order. ``row_no`` is the global row number."""
    export_df = with_global_row_number(points.drop("updated_at"), TIME_ORDER, "row_no")
    # Cast to string, or the CSV writer would use scientific notation for small decimals.
    export_df = export_df.withColumns(
        {col_name: col(col_name).try_cast("string") for col_name in ("lat", "lon")}
    )
    export_df.write.option("timeZone", "UTC").csv(
        output_dir, header=True, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )


def read_points_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.csv(input_dir, EXPORTED_POINTS, header=True, mode="FAILFAST")


def export_daily_maps(points: DataFrame, output_dir: str) -> DataFrame:
    """Write ``dt=<date>/<user_id>.geojson`` for every device and day, and return the documents."""
    maps = checkpoint_dataframe(daily_maps(points))
    relative_path = concat(
        lit("dt="), col("dt").cast("string"), lit("/"), "user_id", lit(".geojson")
    )
    write_text_files(
        maps.select(relative_path.alias("name"), col("geojson").alias("text")),
        output_dir,
    )
    return maps


def export_masked_routes(
    points: DataFrame, output_dir: str, radius_m: float = 200
) -> DataFrame:
    """Write the ``masked_routes`` as newline-delimited GeoJSON and return them with their trips.

    The files contain no ids or timestamps. Lines are partitioned and sorted by content hash, so order leaks nothing.
    """
    segments = stored(masked_routes(points, radius_m))
    segments.select("line").hint("rebalance", "line").sortWithinPartitions(
        xxhash64("line")
    ).write.text(output_dir)
    return segments
