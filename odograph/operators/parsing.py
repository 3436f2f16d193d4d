"""Helpers for parsing text once per row and strictly decoding JSON against a schema."""

import secrets
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    inline_outer,
    isnotnull,
    lit,
    schema_of_variant,
    struct,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from odograph.functions.numbers import is_finite

RECORD_COLUMN = "record"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Randomized so that senders cannot forge this JSON key.
_SENTINEL_KEY = f"k{secrets.token_hex(8)}"


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, blocking predicate pushdown to avoid re-evaluating them.

    With ``withColumns``, Spark inlines a column's expression into every filter that references it. Filters
    on a generator's output cannot be pushed below it, so these columns come from a single-row generator.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(
        *passthrough_cols,
        inline_outer(array(struct(*(c.alias(name) for name, c in columns.items())))),
    )


def with_json_record(rows: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse a string or binary JSON column into ``record``, which is null if validation fails.

    The input must be valid UTF-8 and contain exactly one object, with correctly typed fields, finite
    numbers and all non-nullable fields present. Keys outside the schema are ignored.

    ``from_json`` alone is too permissive. It ignores trailing text, so the input is parsed as the first of
    exactly two array elements. The array and its second element use a secret sentinel key, which rejects
    input that closes the array or opens another. ``from_json`` also coerces any value to a string, so
    string fields are parsed as variants and then type-checked.
    """
    text = try_validate_utf8(col(column).cast("string"))
    variant_schema = StructType(
        [
            StructField(
                field.name, VariantType() if _is_string_field(field) else field.dataType
            )
            for field in schema
        ]
    )
    envelope_schema = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(variant_schema.add(_SENTINEL_KEY, "boolean")))
        .add("fault", StringType())
    )
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    parsed = from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)
    items_path = f"_parsed.{_SENTINEL_KEY}"
    payload = expr(
        f"if(_parsed.fault IS NULL AND get({items_path}, 1).{_SENTINEL_KEY}, {items_path}[0], NULL)"
    )
    rows = with_columns_no_pushdown(
        with_columns_no_pushdown(rows, _parsed=parsed), _item=payload
    )

    checks, values = [isnotnull("_item")], []
    for field in schema:
        value = col(f"_item.`{field.name}`")
        if _is_string_field(field):
            checks.append(
                coalesce(schema_of_variant(value).isin("STRING", "VOID"), lit(True))
            )
            value = value.cast("string")
        if field.dataType == DoubleType():
            checks.append(coalesce(is_finite(value), lit(field.nullable)))
        elif not field.nullable:
            checks.append(isnotnull(value))
        values.append(value.alias(field.name))
    record = when(reduce(and_, checks), struct(*values))
    return with_columns_no_pushdown(rows, **{RECORD_COLUMN: record}).drop(
        "_parsed", "_item"
    )


def _is_string_field(field: StructField) -> bool:
    return field.dataType == StringType()
