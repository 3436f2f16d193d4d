"""Test data builders. Each row is a dict of the fields relevant to the test; other fields get defaults."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from odograph import schemas
from odograph.sources.loads import LoadTable

START = datetime(2024, 3, 4, 8, tzinfo=UTC)
START_S = int(START.timestamp())

# Degrees per metre, northwards and eastwards, at a latitude of 10 degrees.
NORTH, EAST = 1 / 110_607.765, 1 / 109_639.364


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def to_decimal_degrees(value: float | None) -> Decimal | None:
    return None if value is None else Decimal(f"{value:.8f}")


def place(north_m: float = 0, east_m: float = 0) -> dict:
    return {"lat": 10 + north_m * NORTH, "lon": 20 + east_m * EAST}


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_point_rows(rows: Iterable[dict]) -> list[dict]:
    """Build trip point rows. ``t`` is the fix time in seconds after ``START`` and defaults to the row index."""
    records = []
    for i, overrides in enumerate(rows):
        row = {
            "id": i + 1,
            "trip_id": 1,
            "user_id": 1,
            **place(),
            "altitude": 100.0,
            "speed": 5.0,
            **overrides,
        }
        ts = at(row.get("t", i))
        records.append(
            {
                "updated_at": ts,
                **row,
                "ts": ts,
                "lat": to_decimal_degrees(row["lat"]),
                "lon": to_decimal_degrees(row["lon"]),
            }
        )
    return records


def make_report_rows(rows: Iterable[dict]) -> list[dict]:
    """Build GPS report rows. Each defaults to an online fix with no clock drift, 10 m north of the previous one."""
    defaults = {
        "user_id": 1,
        "trip_id": 1,
        "is_online": True,
        "report_class": "TPV",
        "fix_mode": 3,
    }
    return [
        {
            **defaults,
            "seq": i + 1,
            "received_at": at(i),
            "fix_time": at(i).isoformat(),
            **place(10 * i),
            **overrides,
        }
        for i, overrides in enumerate(rows)
    ]


def payload(**fields: object) -> str:
    point = {
        "tripId": 1,
        "userId": 1,
        "lat": 10.5,
        "lon": 20.5,
        "altitude": 100,
        "speed": 5,
        "timestamp": START_S,
    }
    return json.dumps(point | fields)


def make_message_rows(rows: Iterable[dict]) -> list[dict]:
    """Build message rows that arrive ``t`` seconds after ``START`` (default: row index). ``value`` is str or bytes."""
    records = []
    for i, overrides in enumerate(rows):
        value = overrides.get("value", payload())
        value = value.encode() if isinstance(value, str) else value
        metadata = {
            "msg_offset": i,
            "msg_partition": 0,
            "arrived_at": at(overrides.get("t", i)),
        }
        records.append({**metadata, "msg_key": b"1", "msg_value": value, **overrides})
    return records


def points(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, make_point_rows(rows), schemas.TRIP_POINTS)


def reports(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, make_report_rows(rows), schemas.GPS_REPORTS)


def topic(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, make_message_rows(rows), schemas.POINT_MESSAGES)


def make_track_files(spark: SparkSession, *texts: str) -> DataFrame:
    return make_dataframe(
        spark,
        [(n, 1, "drive", text) for n, text in enumerate(texts, start=1)],
        schemas.TRACK_FILES,
    )


def make_batched_stream(
    spark: SparkSession,
    folder: Path,
    rows: DataFrame,
    schema: StructType,
    *conditions: str,
) -> DataFrame:
    """Build a stream with one micro-batch of matching rows per filter condition."""
    source_table = LoadTable(spark, f"{folder}/inbox", schema)
    for condition in conditions:
        source_table.append(rows.where(condition).coalesce(1))
    return source_table.read_stream(files_per_batch=1)


def make_nmea_sentence(body: str) -> str:
    """Build an NMEA sentence with its checksum."""
    checksum = 0
    for byte in body.encode():
        checksum ^= byte
    return f"${body}*{checksum:02X}"


def column(rows: DataFrame, name: str, by: str | None = None) -> list:
    return rows.orderBy(by or name).select(name).toArrow()[name].to_pylist()
