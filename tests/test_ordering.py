import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag

from odograph.operators import ordering
from odograph.operators.joins import join_lookup
from odograph.operators.ordering import (
    SLICE_ROWS_SETTING,
    with_global_row_number,
    group_and_sort,
)
from odograph.operators.quantiles import histogram, percentiles
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal, collect_sorted_rows

WINDOW_SPEC = "PARTITION BY key ORDER BY time, id"


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: most rows have key 0, most of those share one time, and most values are null."""
    rng = random.Random(3)
    records = [
        (
            rng.choice([0, 0, 0, 0, 1, rng.randrange(30)]),
            rng.choice([5, 5, rng.randrange(-(10**15), 10**15)]),
            row_id,
            rng.choice([None] * 8 + [rng.randrange(100)]),
        )
        for row_id in range(400)
    ]
    return make_dataframe(spark, records, "key long, time long, id long, value long")


@pytest.mark.parametrize("slice_rows", [1, 7, 60, 10_000])
def test_results_match_spark_window_functions_for_any_slice_size(
    rows, configure, slice_rows
):
    configure(SLICE_ROWS_SETTING, slice_rows)
    value, predicate = col("value"), "id % 5 > 0"
    sliced = group_and_sort(rows, ["key"], ["time", "id"]).where(predicate)
    assert sliced.is_cut == (slice_rows < 400)
    result = sliced.along(
        before=ordering.previous(value),
        after=ordering.lead_value(value),
        known=ordering.last_non_null(value),
        known_before=ordering.last_non_null(value, before=True),
        number=ordering.row_number(),
        total=ordering.running_sum("id"),
        highest=ordering.running_max(value),
        lowest=ordering.aggregate_over_group(F.min, value),
    )
    expected = rows.where(predicate).selectExpr(
        "*",
        f"lag(value) OVER ({WINDOW_SPEC})",
        f"lead(value) OVER ({WINDOW_SPEC})",
        f"last(value, true) OVER ({WINDOW_SPEC})",
        f"lag(value) IGNORE NULLS OVER ({WINDOW_SPEC})",
        f"row_number() OVER ({WINDOW_SPEC})",
        f"sum(id) OVER ({WINDOW_SPEC})",
        f"max(value) OVER ({WINDOW_SPEC})",
        "min(value) OVER (PARTITION BY key)",
    )
    assert_rows_equal(result.own_rows(), collect_sorted_rows(expected))


def test_lookback_spans_multiple_slices(rows, slice_at):
    slice_at(6)
    groups = group_and_sort(rows, ["key"], ["time", "id"]).looking_back(20)
    result = groups.with_columns(
        earlier=lag("id", 20).over(groups.slice_window)
    ).own_rows()
    assert_rows_equal(
        result,
        collect_sorted_rows(rows.selectExpr("*", f"lag(id, 20) OVER ({WINDOW_SPEC})")),
    )


def test_scan_keeps_state_across_arrow_batches_and_resets_per_group(rows, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)

    def accumulate_ids(arrays, total):
        totals = np.cumsum(arrays["id"]) + (total or 0)
        return [totals], totals[-1]

    result = (
        group_and_sort(rows, ["key"], ["time", "id"])
        .scan(accumulate_ids, ["id"], "total long")
        .own_rows()
    )
    assert_rows_equal(
        result,
        collect_sorted_rows(rows.selectExpr("*", f"sum(id) OVER ({WINDOW_SPEC})")),
    )


def test_global_row_numbers_are_consecutive_and_sorted(rows, slice_at):
    slice_at(30)
    result = with_global_row_number(
        rows, ["time", "id"], "number", after=1000
    ).collect()
    assert [row.number for row in result] == list(range(1001, 1401))
    assert [(row.time, row.id) for row in result] == sorted(
        (row.time, row.id) for row in result
    )


def test_skewed_key_with_tied_timestamps_is_sliced_by_default(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "0L AS time", "id"
    )
    groups = group_and_sort(df, ["key"], ["time", "id"])
    max_slice_rows = (
        groups.rows.groupBy(*groups.slice_keys).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 900_000 / 8


def test_handles_maximum_number_of_slices(spark, configure):
    configure(SLICE_ROWS_SETTING, 1)
    groups = group_and_sort(
        spark.range(ordering.MAX_CUTS).selectExpr("id % 2 AS key", "id"),
        ["key"],
        ["id"],
    )
    result = groups.along(before=ordering.previous("id")).rows
    correct_count, slice_count = result.selectExpr(
        "count_if(before = id - 2)", f"count(DISTINCT key, {ordering.SLICE_COL})"
    ).first()
    assert (correct_count, slice_count) == (ordering.MAX_CUTS - 2, ordering.MAX_CUTS)


def test_chained_steps_share_one_shuffle_and_one_sort(rows, slice_at, capsys):
    slice_at(50)
    first_step = (
        group_and_sort(rows, ["key"], ["time", "id"])
        .along(before=ordering.previous("time"))
        .where("time <> before")
    )
    first_step.along(number=ordering.row_number()).rows.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange hashpartitioning"), plan.count("- Sort ")) == (1, 1)


def test_join_lookup_on_aggregate_allows_aqe_skew_join(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, -1, id % 999) AS key", "id"
    )
    joined = join_lookup(df, df.groupBy("key").count(), ["key"]).where("id + count < 0")
    joined.collect()
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_percentiles_are_exact_and_ignore_nulls(rows, slice_at):
    slice_at(4)
    result = percentiles(
        histogram(rows, ["key"], "value"), ["key"], "value", {"median": 50, "upper": 75}
    )
    exact = [
        expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY value)")
        for quantile in (0.5, 0.75)
    ]
    assert_rows_equal(result, collect_sorted_rows(rows.groupBy("key").agg(*exact)))
