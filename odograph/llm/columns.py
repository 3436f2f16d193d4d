"""Column helpers shared by the corpus operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    log,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is computed once per row. Without the ``explode``, Spark would inline the expression into
    every downstream filter on one of the fields.
    """
    name = unique_column_name(df, "record")
    df = df.withColumn(name, explode(array(struct_col)))
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def hash128(*cols: Column | str) -> Column:
    """Return a 128-bit hash as a struct. 64-bit hashes would collide across the lines of a large corpus."""
    return struct(xxhash64(*cols).alias("high"), xxhash64(lit(1), *cols).alias("low"))


def document_key() -> Column:
    """Return a document key that tolerates null or reused ids. Rows with the same id and text share a key."""
    return hash128("doc_id", text_or_empty())


def join_document_results(
    docs: DataFrame, results: DataFrame, output_col: str
) -> DataFrame:
    """Left-join ``results`` on the ``document`` key, adding ``found`` as ``output_col`` (null if unmatched)."""
    join_key = unique_column_name(docs, "document")
    results = results.select(
        col("document").alias(join_key), col("found").alias(output_col)
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(results, join_key, "left")
        .drop(join_key)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body uses it in a loop over an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running sums or maxima in log(n) passes. Appending one by one would copy O(n^2) elements."""
    levels = sequence(
        lit(0), floor(log(greatest(size(values), lit(1))) / math.log(2)).cast("int")
    )

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return aggregate(levels, values, scan_step)
