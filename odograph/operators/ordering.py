"""Skew-tolerant window functions.

``Window.partitionBy("user_id")`` sends all of a device's rows to one task, and one cloned address
can account for a third of a table. ``group_and_sort`` samples the table and range-partitions each
oversized group into *slices*. Windows then run per slice. State needed from other slices (such as the
previous row or a running total) is joined in as a *carry* from a table with one row per slice.

When no group is oversized, the plan is a plain window with no slices or carries. The sample only
determines the slice boundaries; results do not depend on where they fall.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from odograph.operators.batches import equal_key_spans
from odograph.workspace import checkpoint_dataframe, stored

SLICE_COL = "_slice"
OVERLAP_COL = "_borrowed"

# Overrides both the threshold for splitting a group and the target slice size.
SLICE_ROWS_SETTING = "spark.odograph.sliceRows"

# Groups up to SMALL_GROUP_ROWS are not worth splitting; groups over LARGE_GROUP_ROWS exceed a task's memory.
SMALL_GROUP_ROWS = 50_000
LARGE_GROUP_ROWS = 2_000_000
# Slices are hash-partitioned, so many small slices balance tasks better than a few large ones.
SLICES_PER_TASK = 8
# These bound the collected sample and the broadcast carry table regardless of input size.
MAX_CUTS = 32_768
SAMPLES_PER_SLICE = 16
_FEW_CUTS_THRESHOLD = 12

Arrays = dict[str, np.ndarray]
ScanStep = Callable[[Arrays, Any], tuple[Sequence[np.ndarray], Any]]


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into three stages so that it can be evaluated per slice.

    ``summary`` aggregates one slice, given the sort key. ``carry`` combines a group's slice summaries
    into the state each slice needs. ``value`` computes a row's result from the window over its own
    slice and that carry, which is null for a group with a single slice.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    value: Callable[[WindowSpec, Column], Column]


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous(column: Column | str) -> SlicedWindowFunction:
    """Return the previous row's value (``lag``), or null for a group's first row."""
    return SlicedWindowFunction(
        summary=lambda sort_key: max_by(column, sort_key),
        carry=lambda last, group_window: lag(last).over(group_window),
        value=lambda window, carry: call_function("lag", column, lit(1), carry).over(
            window
        ),
    )


def lead_value(column: Column | str) -> SlicedWindowFunction:
    """Return the next row's value (``lead``), or null for a group's last row."""
    return SlicedWindowFunction(
        summary=lambda sort_key: min_by(column, sort_key),
        carry=lambda first, group_window: lead(first).over(group_window),
        value=lambda window, carry: call_function("lead", column, lit(1), carry).over(
            window
        ),
    )


def last_non_null(column: Column, *, before: bool = False) -> SlicedWindowFunction:
    """Return the last non-null value up to the current row (forward fill). ``before`` excludes the current row."""
    frame = _before if before else _cumulative_frame
    return SlicedWindowFunction(
        summary=lambda sort_key: max_by(column, when(column.isNotNull(), sort_key)),
        carry=lambda last, group_window: F.last(last, ignorenulls=True).over(
            _before(group_window)
        ),
        value=lambda window, carry: coalesce(
            F.last(column, ignorenulls=True).over(frame(window)), carry
        ),
    )


def aggregate_preceding_slices(
    agg_func: Callable[[Column | str], Column], column: Column | str
) -> SlicedWindowFunction:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` over the group's preceding slices; null if there are none."""
    return SlicedWindowFunction(
        summary=lambda _: agg_func(column),
        carry=lambda partial, group_window: agg_func(partial).over(
            _before(group_window)
        ),
        value=lambda _, carry: carry,
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return replace(
        aggregate_preceding_slices(F.sum, lit(1)),
        value=lambda window, carry: F.row_number().over(window).cast("long")
        + coalesce(carry, lit(0)),
    )


def running_sum(column: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null column, including the current row."""
    return replace(
        aggregate_preceding_slices(F.sum, column),
        value=lambda window, carry: F.sum(column).over(_cumulative_frame(window))
        + coalesce(carry, lit(0)),
    )


def running_max(column: Column | str) -> SlicedWindowFunction:
    return replace(
        aggregate_preceding_slices(F.max, column),
        value=lambda window, carry: greatest(
            F.max(column).over(_cumulative_frame(window)), carry
        ),
    )


def aggregate_over_group(
    agg_func: Callable[[Column | str], Column], column: Column | str
) -> SlicedWindowFunction:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` over the entire group and return the result on every row."""
    return SlicedWindowFunction(
        summary=lambda _: agg_func(column),
        carry=lambda partial, group_window: agg_func(partial).over(
            _whole(group_window)
        ),
        value=lambda window, carry: coalesce(
            carry, agg_func(column).over(_whole(window))
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Chained operations share one shuffle and one sort.

    ``cut_rows`` is the subset of rows in split groups, selected by the ``in_cut_group`` predicate, so
    that computing carries reads only those groups. It is None when no group was split.
    ``whole_rows`` is the approximate maximum row count of an unsplit group.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cut_rows: DataFrame | None = None
    whole_rows: int = LARGE_GROUP_ROWS
    in_cut_group: Column | None = None

    @property
    def is_cut(self) -> bool:
        return self.cut_rows is not None

    @property
    def slice_keys(self) -> tuple[str, ...]:
        """Partition columns identifying a task-sized slice. The most granular key comes first for faster sorting."""
        return (*reversed(self.keys), *([SLICE_COL] if self.is_cut else []))

    @property
    def slice_window(self) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``func``, which must preserve the key, order and slice columns and process groups independently."""
        return replace(
            self,
            rows=func(self.rows),
            cut_rows=func(self.cut_rows) if self.is_cut else None,
        )

    def where(self, condition: Column | str) -> Self:
        return self.transform(lambda df: df.where(condition))

    def only(self, keys_df: DataFrame) -> Self:
        """Keep the groups whose keys appear in ``keys_df``."""
        return self.transform(lambda df: df.join(keys_df, list(self.keys), "left_semi"))

    def with_columns(self, **columns: Column) -> Self:
        return self.transform(lambda df: df.withColumns(columns))

    def drop(self, *columns: str) -> Self:
        return self.transform(lambda df: df.drop(*columns))

    def subdivided(self, key: str) -> Self:
        """Add a grouping key, which must identify runs of consecutive rows."""
        return replace(self, keys=(*self.keys, key))

    def settled(self) -> Self:
        """Materialize the rows if any group was split, to avoid recomputing the lineage for every carry."""
        if not self.is_cut:
            return self
        df = stored(self.rows)
        return replace(self, rows=df, cut_rows=df.where(self.in_cut_group))

    def along(self, **functions: SlicedWindowFunction) -> Self:
        """Add columns by evaluating window functions over each group, across slice boundaries."""
        window = self.slice_window
        if not self.is_cut:
            return self.with_columns(
                **{name: f.value(window, lit(None)) for name, f in functions.items()}
            )
        carry_functions = {
            f"_carried_{name}": function for name, function in functions.items()
        }
        carries = broadcast(self._carries(carry_functions))
        values = {
            name: f.value(window, col(f"_carried_{name}"))
            for name, f in functions.items()
        }
        joined = self.transform(
            lambda df: df.join(carries, list(self.slice_keys), "left")
        )
        return joined.with_columns(**values).drop(*carry_functions)

    def _carries(self, functions: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Build the carry table: one row per slice of each multi-slice group, at most ``2 * MAX_CUTS`` rows."""
        sort_key = struct(*self.order)
        group_window = Window.partitionBy(*self.keys).orderBy(SLICE_COL)
        return checkpoint_dataframe(
            self.cut_rows.groupBy(*self.slice_keys)
            .agg(*(f.summary(sort_key).alias(name) for name, f in functions.items()))
            .select(
                *self.slice_keys,
                *(
                    f.carry(col(name), group_window).alias(name)
                    for name, f in functions.items()
                ),
                count("*").over(_whole(group_window)).alias("_slices"),
            )
            .where("_slices > 1")
            .drop("_slices")
        )

    def looking_back(self, lookback_rows: int) -> Self:
        """Copy the preceding ``lookback_rows`` rows into each slice as overlap; ``own_rows`` removes them.

        The overlap lets ``slice_window`` and ``scan`` look back that many rows without carries.
        """
        if not self.is_cut:
            return self
        slice_rows = _get_configured_slice_rows(self.rows.sparkSession) or max(
            SMALL_GROUP_ROWS, lookback_rows
        )
        source_slice = f"(_row - 1) div {slice_rows}"
        last_slice = f"(_row - 1 + {lookback_rows}) div {slice_rows}"
        return (
            self.along(_row=row_number())
            .with_columns(
                **{SLICE_COL: explode(expr(f"sequence({source_slice}, {last_slice})"))}
            )
            .with_columns(**{OVERLAP_COL: expr(f"{SLICE_COL} <> {source_slice}")})
            .drop("_row")
        )

    def own_rows(self) -> DataFrame:
        """Return the DataFrame with overlap rows and the slice and overlap columns removed."""
        df = (
            self.rows.where(~col(OVERLAP_COL))
            if OVERLAP_COL in self.rows.columns
            else self.rows
        )
        return df.drop(SLICE_COL, OVERLAP_COL)

    def scan(self, step: ScanStep, reads: Sequence[str], adds: str) -> Self:
        """Add columns with a stateful scan, for recurrences that window functions cannot express.

        ``step(arrays, state)`` receives the ``reads`` columns for consecutive rows of one slice and the
        state from its previous call (None at the start of a slice). It returns one array per column in
        the DDL schema ``adds``, plus the new state. Only one Arrow batch is in memory at a time.
        """
        keys = self.slice_keys
        order = self.order
        added_schema = StructType.fromDDL(adds)
        added_names = added_schema.names

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_key, state = None, None
            for batch in filter(len, batches):
                arrays = {
                    name: batch[name].to_numpy(zero_copy_only=False) for name in reads
                }
                results = []
                for key, span in equal_key_spans(batch, keys):
                    chunk = {name: array[span] for name, array in arrays.items()}
                    result, state = step(chunk, state if key == current_key else None)
                    results.append(result)
                    current_key = key
                columns = [
                    pa.array(np.concatenate(parts))
                    for parts in zip(*results, strict=True)
                ]
                yield pa.record_batch(
                    [*batch.columns, *columns],
                    names=[*batch.schema.names, *added_names],
                )

        return self.transform(
            lambda df: df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
            .sortWithinPartitions(*keys, *order)
            .mapInArrow(scan_partition, StructType([*df.schema, *added_schema]))
        )

    def cut_after(self, boundaries: Sequence[tuple]) -> Self:
        """Reassign slices. Each boundary is a slice's inclusive upper bound, as numeric key and order values."""
        df = self.rows.drop(SLICE_COL)
        if not boundaries:
            return replace(self, rows=df, cut_rows=None)
        boundaries = sorted(set(boundaries))
        boundaries = boundaries[:: math.ceil(len(boundaries) / MAX_CUTS)]
        fields = _to_numeric_columns(df, (*self.keys, *self.order))
        in_cut_group = lit(True)
        for index, field in enumerate(fields[: len(self.keys)]):
            in_cut_group &= field.isin(
                sorted({boundary[index] for boundary in boundaries})
            )
        sliced = df.withColumn(
            SLICE_COL,
            when(
                in_cut_group, _count_boundaries_below(df, fields, boundaries)
            ).otherwise(0),
        )
        # Without grouping keys, use the slice number as the partition ID so that output files are in order.
        partitioned = (
            sliced
            if self.keys
            else sliced.repartitionById(len(boundaries) + 1, SLICE_COL)
        )
        return replace(
            self,
            rows=partitioned,
            cut_rows=sliced.where(in_cut_group),
            in_cut_group=in_cut_group,
        )


def group_and_sort(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    like: DataFrame | None = None,
) -> OrderedGroups:
    """Group ``df`` by non-null ``keys`` and sort each group by ``order``, which must have no ties.

    Key and order columns must be numbers, dates or timestamps. Without keys, the whole table is one group.
    This eagerly counts and samples ``df``, so apply filters afterwards. If ``df`` is expensive to compute,
    pass a materialized table with the same key and order columns and distribution as ``like``.
    """
    source = df if like is None else like
    total_rows = source.count()
    max_group_rows, slice_rows = _get_size_limits(df.sparkSession, total_rows)
    groups = OrderedGroups(df, tuple(keys), tuple(order), whole_rows=max_group_rows)
    if total_rows <= max_group_rows:
        return groups
    fraction = min(SAMPLES_PER_SLICE / slice_rows, 1.0)
    sample = (
        source.select(*_to_numeric_columns(source, (*keys, *order)))
        .sample(fraction, seed=0)
        .dropna()
    )
    boundaries = []
    for _, group_sample in groupby(
        sorted(map(tuple, sample.collect())), key=lambda row: row[: len(keys)]
    ):
        sort_keys = list(group_sample)
        if (estimated_rows := len(sort_keys) / fraction) > max_group_rows:
            num_slices = (
                math.ceil(estimated_rows / slice_rows)
                if keys
                else round(total_rows / max_group_rows)
            )
            boundaries += [
                sort_keys[len(sort_keys) * index // num_slices - 1]
                for index in range(1, num_slices)
            ]
    return groups.cut_after(boundaries)


def with_global_row_number(
    df: DataFrame, order: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive global row numbers starting at ``after + 1``. Output partitions follow the same order."""
    numbered = group_and_sort(df, [], order).along(**{output_col: row_number()})
    sorted_df = numbered.rows.sortWithinPartitions(*numbered.slice_keys, *order)
    return sorted_df.select((col(output_col) + after).alias(output_col), *df.columns)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task may hold in memory."""
    return _get_configured_slice_rows(spark) or LARGE_GROUP_ROWS


def _get_size_limits(spark: SparkSession, total_rows: int) -> tuple[int, int]:
    """Return the row limit for an unsplit group (about one task's share) and the target rows per slice."""
    rows_per_task = min(
        max(total_rows // get_shuffle_partitions(spark), SMALL_GROUP_ROWS),
        LARGE_GROUP_ROWS,
    )
    configured = _get_configured_slice_rows(spark)
    min_rows = math.ceil(total_rows / MAX_CUTS)
    return max(configured or rows_per_task, min_rows), max(
        configured or rows_per_task // SLICES_PER_TASK, min_rows
    )


def _count_boundaries_below(
    df: DataFrame, fields: Sequence[Column], boundaries: Sequence[tuple]
) -> Column:
    """Count the boundaries below each row's sort key, using binary search unless there are only a few.

    The search is a single ``F.aggregate`` over a literal. Chained projections would stay within codegen,
    but Spark traces join keys through such a chain at a cost that triples with each projection.
    """
    sort_key = struct(*fields)
    key_schema = df.select(sort_key).schema[0].dataType
    boundaries_json = json.dumps(
        [dict(zip(key_schema.names, boundary, strict=True)) for boundary in boundaries]
    )
    bounds = from_json(lit(boundaries_json), f"array<{key_schema.simpleString()}>")
    if len(boundaries) <= _FEW_CUTS_THRESHOLD:
        return sum(
            (bounds[index] < sort_key).cast("int") for index in range(len(boundaries))
        )
    strides = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    return aggregate(
        strides,
        lit(0),
        lambda low, stride: when(
            try_element_at(bounds, low + stride) < sort_key, low + stride
        ).otherwise(low),
    )


def _get_configured_slice_rows(spark: SparkSession) -> int | None:
    setting = spark.conf.get(SLICE_ROWS_SETTING, None)
    return None if setting is None else int(setting)


def _to_numeric_columns(df: DataFrame, names: Sequence[str]) -> list[Column]:
    converters = {"timestamp": unix_micros, "date": unix_date}
    dtypes = dict(df.dtypes)
    return [converters.get(dtypes[name], col)(name).alias(name) for name in names]
