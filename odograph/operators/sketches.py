"""Approximate percentiles and distinct counts using bounded-size sketches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
)

from odograph.functions.numbers import MOVING_SPEED
from odograph.functions.positions import cell_id, has_position
from odograph.functions.times import utc_date

SPEED_PERCENTILES = {"p50_speed": 0.5, "p85_speed": 0.85, "p99_speed": 0.99}

# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
_COVERAGE_METRICS = ("cells", "trips", "devices")


def daily_speed_percentiles(
    points: DataFrame,
    percentiles: Mapping[str, float] = SPEED_PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of moving speed per UTC day, with a relative rank error of at most ``rank_error``."""
    estimates = percentile_approx(
        "speed", list(percentiles.values()), round(1 / rank_error)
    )
    return (
        points.where(col("speed") >= MOVING_SPEED)
        .groupBy(utc_date("ts").alias("dt"))
        .agg(
            count("*").alias("points"),
            *(estimates[i].alias(name) for i, name in enumerate(percentiles))
        )
    )


def daily_coverage_summaries(points: DataFrame) -> DataFrame:
    """Return the point count and mergeable HyperLogLog sketches of cells, trips and devices per UTC day."""
    metric_columns = zip(
        _COVERAGE_METRICS, (cell_id(), col("trip_id"), col("user_id")), strict=True
    )
    sketches = [
        hll_sketch_agg(column, _HLL_REGISTER_BITS).alias(name)
        for name, column in metric_columns
    ]
    points_by_day = points.where(has_position()).groupBy(utc_date("ts").alias("dt"))
    return points_by_day.agg(count("*").alias("points"), *sketches)


def trailing_coverage(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate coverage over the ``days`` calendar days ending on each summary date, without rereading points."""
    distinct_counts = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in _COVERAGE_METRICS
    ]
    return (
        summaries.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("dt", "age").alias("dt"))
        .agg(
            F.sum("points").alias("points"),
            *distinct_counts,
            F.min("age").alias("youngest")
        )
        .where("youngest = 0")
        .drop("youngest")
    )
