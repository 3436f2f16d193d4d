"""Daily speed reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, negative, row_number, struct

from odograph.functions.numbers import MAX_PLAUSIBLE_SPEED, mph
from odograph.functions.times import utc_date
from odograph.operators.legacy import filter_valid_timestamps


def daily_top_speed(points: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the maximum speed in miles per hour per UTC day. Accepts either point table, or a stream."""
    points_by_day = filter_valid_timestamps(points).groupBy(utc_date("ts").alias("dt"))
    return points_by_day.agg(mph(F.max("speed")).alias("speed_mph"), *extra_aggs)


def fastest_trips_per_day(points: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's fastest trips with the time and position of their top speed, excluding implausible readings."""
    peak = F.min(
        struct(
            negative("speed").alias("slowness"),
            "ts",
            "id",
            "user_id",
            "lat",
            "lon",
            "speed",
        )
    )
    # Spark also applies the row_number limit before the shuffle, so no single task has to rank all of a day's trips.
    rank_window = Window.partitionBy("dt").orderBy(
        "peak.slowness", "peak.ts", "peak.id"
    )
    return (
        points.where(col("speed").between(0, MAX_PLAUSIBLE_SPEED))
        .groupBy(utc_date("ts").alias("dt"), "trip_id")
        .agg(peak.alias("peak"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .select(
            *(
                "dt",
                "place",
                "trip_id",
                "peak.user_id",
                "peak.ts",
                "peak.lat",
                "peak.lon",
            ),
            mph(col("peak.speed")).alias("speed_mph"),
        )
    )
