"""Join helpers that handle skewed keys and use predicate pushdown for small key sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from odograph.operators.ordering import get_shuffle_partitions
from odograph.workspace import checkpoint_dataframe

_MAX_PUSHDOWN_KEYS = 500


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per key, without sending all of a hot key's rows to one task.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle. An
    aggregate on the join keys does not, so the lookup table is materialised first.
    """
    return df.join(checkpoint_dataframe(lookup), list(keys), how)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a stored table to the rows matching any row of ``keys``, whose first column must be numeric.

    If that column has few distinct values, they are pushed down to the scan to skip non-matching row groups.
    """
    key_values = [
        row[0]
        for row in keys.select(keys.columns[0])
        .distinct()
        .limit(_MAX_PUSHDOWN_KEYS + 1)
        .collect()
    ]
    if len(key_values) <= _MAX_PUSHDOWN_KEYS:
        df = df.where(col(keys.columns[0]).isin(key_values))
        if len(keys.columns) == 1:
            return df
    return df.join(keys.distinct(), keys.columns, "left_semi")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_task: int = 1_000
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to spread their output across tasks.

    Spark detects skew by input size in bytes, so it misses keys with few input rows but very many output rows.
    """
    salt_counts = left.groupBy(*keys).agg(
        ceil(count("*") / rows_per_task).alias("_shares")
    )
    hot_keys = checkpoint_dataframe(salt_counts.where("_shares > 1"))
    if hot_keys.isEmpty():
        return left.join(right, list(keys))
    num_salts = coalesce("_shares", lit(1))
    join_keys = [*keys, "_share"]
    salted = left.join(hot_keys, list(keys), "left").withColumn(
        "_share", pmod(xxhash64(*left.columns), num_salts)
    )
    replicated = right.join(hot_keys, list(keys), "left").withColumn(
        "_share", explode(sequence(lit(0), num_salts - 1))
    )
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salted, replicated = (
        side.drop("_shares").repartition(num_partitions, *join_keys)
        for side in (salted, replicated)
    )
    return salted.join(replicated, join_keys).drop("_share")
