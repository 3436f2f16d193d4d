"""Encode and decode points as keyed JSON messages, and convert decoded points to point table rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    to_json,
    try_multiply,
    when,
)
from pyspark.sql.types import StructType

from odograph.functions.numbers import is_finite
from odograph.operators.parsing import RECORD_COLUMN, with_json_record
from odograph.schemas import COORDINATE_TYPE, POINT_RECORD

# Point columns as sent by devices and as stored in the table.
POINT_COLUMNS = ("trip_id", "user_id", "lat", "lon", "altitude", "speed", "epoch_s")
STORED_COLUMNS = ("trip_id", "user_id", "lat", "lon", "altitude", "speed", "ts")
MESSAGE_POSITION = ("msg_partition", "msg_offset")

# JSON keys that differ from their column names.
JSON_KEY_TO_COLUMN = {"tripId": "trip_id", "userId": "user_id", "timestamp": "epoch_s"}

# Range of a 32-bit SQL TIMESTAMP column, in epoch seconds.
FIRST_EPOCH_S, LAST_EPOCH_S = 1, 2_147_483_647


def decode(
    messages: DataFrame, schema: StructType = POINT_RECORD, value: str = "msg_value"
) -> DataFrame:
    """Add ``status`` (``ok``, ``no_value`` or ``invalid``) and the parsed fields, which are null unless ``ok``."""
    record = col(RECORD_COLUMN)
    status = (
        when(isnotnull(record), "ok")
        .when(isnull(value), "no_value")
        .otherwise("invalid")
    )
    fields = [
        record[key].alias(JSON_KEY_TO_COLUMN.get(key, key)) for key in schema.names
    ]
    return with_json_record(messages, value, schema).select(
        *messages.columns, status.alias("status"), *fields
    )


def decode_points(messages: DataFrame) -> DataFrame:
    """Return the valid messages with their point fields as sent. Supports batch and streaming DataFrames."""
    return decode(messages).where("status = 'ok'").drop("status")


def decode_spool(entries: DataFrame) -> DataFrame:
    """Decode spool entries. The spool's device id becomes ``owner_id``; ``user_id`` comes from the payload."""
    return decode(entries.withColumnRenamed("user_id", "owner_id"), value="payload")


def device_key(device_col: str = "user_id") -> Column:
    return col(device_col).cast("string").cast("binary")


def point_json() -> Column:
    """Serialise a point as compact JSON. Null or non-finite measurements are sent as 0 so they always decode."""
    fields = []
    for field in POINT_RECORD:
        value = col(JSON_KEY_TO_COLUMN.get(field.name, field.name)).cast(field.dataType)
        if field.name not in JSON_KEY_TO_COLUMN:
            value = when(is_finite(value), value).otherwise(0.0)
        fields.append(value.alias(field.name))
    return to_json(struct(*fields))


def encode(points: DataFrame, topic: str, *headers: str | Column) -> DataFrame:
    """Encode points as messages for ``topic``, keyed by device, with any extra columns as headers."""
    value = point_json().cast("binary").alias("msg_value")
    return points.select(
        lit(topic).alias("topic"), device_key().alias("msg_key"), value, *headers
    )


def has_storable_time() -> Column:
    """Return whether ``epoch_s`` is in the storable range. Millisecond timestamps, for example, are not."""
    return expr(f"epoch_s >= {FIRST_EPOCH_S} AND epoch_s <= {LAST_EPOCH_S}")


def is_storable() -> Column:
    """Return whether a decoded point fits the point table's column types; never null."""
    is_castable = [
        isnotnull(col(name).try_cast(COORDINATE_TYPE)) for name in ("lat", "lon")
    ]
    return coalesce(has_storable_time() & is_castable[0] & is_castable[1], lit(False))


def cast_to_storage_types(points: DataFrame) -> DataFrame:
    """Round coordinates to eight decimals and convert ``epoch_s`` to ``ts``. Values that do not fit become null."""
    micros = try_multiply("epoch_s", lit(1_000_000))
    coordinates = {name: col(name).try_cast(COORDINATE_TYPE) for name in ("lat", "lon")}
    return points.withColumns({**coordinates, "ts": timestamp_micros(micros)}).drop(
        "epoch_s"
    )


def to_trip_rows(points: DataFrame, *, ticks_per_second: int = 1) -> DataFrame:
    """Keep storable points and cast them to the table's types. Use ``ticks_per_second=1000`` for milliseconds."""
    if ticks_per_second != 1:
        points = points.withColumn("epoch_s", expr(f"epoch_s div {ticks_per_second:d}"))
    return cast_to_storage_types(points.where(is_storable()))


def with_write_time(df: DataFrame) -> DataFrame:
    return df.withColumn("updated_at", current_timestamp())
