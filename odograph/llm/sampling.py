"""Bounded training samples for the classifiers."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    create_map,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from odograph.workspace import stored


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds`` folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def collect_training_sample(
    examples: DataFrame,
    features: Column,
    quotas: dict,
    label_counts: dict,
    max_features: int,
) -> pa.Table:
    """Sample documents by id hash and collect their ``label`` and ``features`` array in pseudorandom order.

    ``label_counts`` gives the number of ``examples`` per label, and ``quotas`` the approximate number to sample.
    The result is capped at the sum of the quotas in rows, and at ``max_features`` array elements in total. Rows
    are deduplicated by id. Sampling is deterministic and independent of row order and partitioning.
    """
    rates = {
        label: min(1.0, quota / label_counts[label]) for label, quota in quotas.items()
    }
    rate = create_map(*(lit(item) for entry in rates.items() for item in entry))[
        col("label")
    ]
    uniform = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    # The first filter does not depend on the label, so it is pushed down below the join that adds the labels.
    sampled = examples.where(uniform < max(rates.values())).where(uniform < rate)
    records = sampled.select(
        "doc_id",
        struct((uniform / rate).alias("turn"), "label", features.alias("features")),
    )
    candidates = stored(
        records.toDF("doc_id", "row")
        .groupBy("doc_id")
        .agg(F.min("row").alias("row"))
        .select("row.*")
    )

    ranked = (
        candidates.select("turn", F.size("features"))
        .orderBy("turn")
        .limit(sum(quotas.values()))
        .collect()
    )
    totals = accumulate(size for _, size in ranked)
    cutoff = max(
        (
            key
            for (key, _), total in zip(ranked, totals, strict=True)
            if total <= max_features
        ),
        default=-1,
    )
    return (
        candidates.where(col("turn") <= cutoff)
        .toArrow()
        .sort_by("turn")
        .combine_chunks()
    )


def count_by_label(examples: DataFrame, max_labels: int) -> dict:
    """Return the number of examples per ``label``, sorted by label."""
    label_counts = (
        examples.groupBy("label")
        .count()
        .orderBy("label")
        .limit(max_labels + 1)
        .collect()
    )
    if len(label_counts) > max_labels:
        raise ValueError(f"expected at most {max_labels} different labels")
    return dict(label_counts)
