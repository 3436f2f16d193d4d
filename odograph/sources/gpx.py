"""Parse waypoints, route points and track points from GPX files, preserving document order.

Spark's XML source finds row tags by scanning text, so it would return points from a truncated document
and cannot number them across segments. Each task runs a full XML parser over its documents instead. The
parser only extracts raw strings; numbers and timestamps are parsed in Spark.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    min_by,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from odograph.functions.numbers import parse_number
from odograph.functions.positions import in_range
from odograph.functions.times import parse_iso
from odograph.operators.parsing import with_columns_no_pushdown

POINT_KINDS = ("wpt", "rtept", "trkpt")

_ELEMENT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("file_id", "user_id", "point_no", "segment_no")]
    + [
        (name, pa.string())
        for name in (
            "kind",
            "lat",
            "lon",
            "ele",
            "time",
            "name",
            "desc",
            "distance",
            "fault",
        )
    ]
    + [(name, pa.list_(pa.string())) for name in ("leg_distances", "leg_times")]
)
_ELEMENTS_PER_BATCH = 10_000


def elements(files: DataFrame) -> DataFrame:
    """Return one row of raw strings per point element. Invalid XML yields one row with the error in ``fault``."""
    documents = files.select("file_id", "user_id", col("file_text").cast("binary"))
    return documents.mapInArrow(_parse_partition, from_arrow_schema(_ELEMENT_SCHEMA))


def unreadable_files(raw_df: DataFrame) -> DataFrame:
    return raw_df.where(isnotnull("fault")).select("file_id", "user_id", "fault")


def points(raw_df: DataFrame) -> DataFrame:
    """Parse ``elements`` rows into typed points with valid coordinates. Missing values stay null."""
    numeric_cols = {"lat": "lat", "lon": "lon", "altitude": "ele", "leg_m": "distance"}
    parsed_cols = {
        name: parse_number(col(source_col)) for name, source_col in numeric_cols.items()
    }
    typed_df = with_columns_no_pushdown(
        raw_df, ts=parse_iso(col("time")), **parsed_cols
    )
    return typed_df.where(in_range()).select(
        *(
            "file_id",
            "user_id",
            "kind",
            "point_no",
            "segment_no",
            "lat",
            "lon",
            "altitude",
            "ts",
        ),
        coalesce("name", "desc").alias("label"),
        *("leg_m", "name"),
    )


def extract_planned_routes(raw_df: DataFrame) -> DataFrame:
    """Aggregate ``elements`` rows into one route per file, with its endpoints and planned metres and seconds.

    A route needs at least two points and valid start and end coordinates. A total is null if no value can be parsed.
    """

    def sum_legs(array_col: str) -> Column:
        numbers = array_compact(transform(array_col, parse_number))
        return F.sum(
            when(
                size(numbers) > 0, aggregate(numbers, lit(0.0), lambda acc, x: acc + x)
            )
        )

    endpoints = [
        parse_number(agg_fn(name, "point_no")).alias(f"{prefix}_{name}")
        for prefix, agg_fn in (("start", min_by), ("end", max_by))
        for name in ("lat", "lon")
    ]
    totals = sum_legs("leg_distances").alias("planned_m"), (
        sum_legs("leg_times") / 1000
    ).alias("planned_s")
    routes = (
        raw_df.where("kind = 'rtept'")
        .groupBy("file_id", "user_id")
        .agg(*endpoints, *totals, count("*").alias("points"))
    )
    return routes.where(
        (col("points") >= 2)
        & in_range("start_lat", "start_lon")
        & in_range("end_lat", "end_lon")
    )


def _parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        {"file_id": file_id, "user_id": user_id, **element}
        for batch in batches
        for file_id, user_id, content in zip(*batch.to_pydict().values(), strict=True)
        for element in _parse_gpx(content)
    )
    for chunk in batched(rows, _ELEMENTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, _ELEMENT_SCHEMA)


def _parse_gpx(content: bytes) -> Iterator[dict]:
    try:
        root = ElementTree.fromstring(content.decode())
    except (ElementTree.ParseError, UnicodeDecodeError) as error:
        yield {"fault": str(error)}
        return
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    segments = enumerate(root.iter("trkseg"), start=1)
    segment_no_by_point = {
        point: segment_no
        for segment_no, segment in segments
        for point in segment.iter("trkpt")
    }
    tag_counts = Counter()
    for point in root.iter():
        if point.tag in POINT_KINDS:
            tag_counts[point.tag] += 1
            child_values = {
                tag: _get_text(point.find(tag))
                for tag in ("ele", "time", "name", "desc")
            }
            extensions = point.find("extensions")
            yield {
                "kind": point.tag,
                "point_no": tag_counts[point.tag],
                "segment_no": segment_no_by_point.get(point),
                "lat": point.get("lat", "").strip(),
                "lon": point.get("lon", "").strip(),
                "distance": (
                    None
                    if extensions is None
                    else _get_text(extensions.find(".//distance"))
                ),
                "leg_distances": _get_extension_values(point, "distance"),
                "leg_times": _get_extension_values(point, "time"),
                **child_values,
            }


def _get_extension_values(point: ElementTree.Element, tag: str) -> list[str] | None:
    return (
        [_get_text(element) for element in point.iterfind(f"extensions//{tag}")]
        if point.tag == "rtept"
        else None
    )


def _get_text(element: ElementTree.Element | None) -> str | None:
    return None if element is None else "".join(element.itertext()).strip()
