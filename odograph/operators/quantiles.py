"""Exact percentiles for groups too large for ``percentile``, which collects a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from odograph.operators.ordering import (
    group_and_sort,
    aggregate_over_group,
    running_sum,
)
from odograph.workspace import checkpoint_dataframe

OCCURRENCES = "occurrences"


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count the occurrences of each value per group, with optional additional aggregates."""
    return checkpoint_dataframe(
        df.groupBy(*keys, value_col).agg(count("*").alias(OCCURRENCES), *extra_aggs)
    )


def sum_occurrences_where(condition: Column) -> Column:
    """Return an aggregate over a histogram that counts the source rows matching ``condition``."""
    return F.sum(when(condition, col(OCCURRENCES)).otherwise(0))


def percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute nearest-rank percentiles for each group of a histogram.

    Null values are ignored. ``extra_aggs`` are additional aggregates over the histogram's rows.
    """
    weight = when(col(value_col).isNotNull(), col(OCCURRENCES)).otherwise(0)
    cumulative = group_and_sort(counts, keys, [value_col]).along(
        reached=running_sum(weight), total=aggregate_over_group(F.sum, weight)
    )
    percentile_aggs = [
        F.min(when(expr(f"100 * reached >= {percent} * total"), col(value_col))).alias(
            name
        )
        for name, percent in percents.items()
    ]
    return cumulative.rows.groupBy(*keys).agg(*percentile_aggs, *extra_aggs)
