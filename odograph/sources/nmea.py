"""Validate the sentences in NMEA 0183 receiver logs and parse them into GPS fixes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    isnotnull,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    when,
)

from odograph.functions.numbers import METRES_PER_NAUTICAL_MILE, parse_number
from odograph.functions.positions import non_zero
from odograph.functions.times import SECONDS_PER_HOUR
from odograph.operators.cleaning import drop_consecutive_duplicates
from odograph.operators.ordering import group_and_sort
from odograph.operators.parsing import with_columns_no_pushdown
from odograph.sources.files import explode_lines

# Comma-separated fields of the two sentence types used to build a fix.
RMC_FIELDS = (
    "name",
    "time",
    "validity",
    "lat",
    "north_south",
    "lon",
    "east_west",
    "knots",
    "course",
    "date",
)
GGA_FIELDS = (
    "name",
    "time",
    "lat",
    "north_south",
    "lon",
    "east_west",
    "quality",
    "satellites",
    "dilution",
    "altitude",
)
_FIX_KEY_FIELDS = ("time", "lat", "north_south", "lon", "east_west")

_SENTENCE_PATTERN = r"(?s)^\$.*\*\p{XDigit}{2}\z"
_DEGREES_MINUTES_PATTERN = r"^(\d+)(\d\d(?:\.\d*)?)\z"
_DATETIME_PATTERN = r"^(\d\d)(\d\d)(\d\d) (\d\d)(\d\d)(\d\d)(?:\.\d*)?\z"


def classify_sentences(files: DataFrame) -> DataFrame:
    """Return each line with its ``verdict`` (``blank``, ``malformed``, ``bad_checksum``, ``sound``) and ``kind``."""
    verdict = (
        when(col("line") == "", "blank")
        .when(~col("line").rlike(_SENTENCE_PATTERN), "malformed")
        .when(
            expr("lpad(hex(checksum), 2, '0') <> upper(right(line, 2))"), "bad_checksum"
        )
        .otherwise("sound")
    )
    lines = explode_lines(files).withColumn(
        "checksum",
        arrow_udf(_compute_xor_checksums, "int")(_extract_body().cast("binary")),
    )
    return with_columns_no_pushdown(
        lines, verdict=verdict, kind=substring(_extract_body(), 3, 3)
    ).drop("checksum")


def audit_sentences(files: DataFrame) -> DataFrame:
    """Count each log's valid and corrupt sentences, and the fixes that the receiver flagged as void."""
    conditions = {
        "line_count": expr("verdict <> 'blank'"),
        "malformed": expr("verdict = 'malformed'"),
        "bad_checksum": expr("verdict = 'bad_checksum'"),
        "rmc": _is_valid_sentence("RMC"),
        "gga": _is_valid_sentence("GGA"),
        "other_sound": expr("verdict = 'sound' AND kind NOT IN ('RMC', 'GGA')"),
        "void_rmc": _is_valid_sentence("RMC")
        & ~_get_field_columns(RMC_FIELDS)["validity"].eqNullSafe("A"),
    }
    sentences_by_file = _split_fields(classify_sentences(files)).groupBy("file_id")
    return sentences_by_file.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )


def points(lines: DataFrame) -> DataFrame:
    """Build cleaned points from the stored output of ``classify_sentences``.

    RMC provides the date and speed, and GGA the altitude. They are joined on their raw time and position
    fields, because receivers send them in either order.
    """
    gga = _get_field_columns(GGA_FIELDS)
    altitudes = (
        _split_fields(lines.where(_is_valid_sentence("GGA")))
        .groupBy("file_id", _build_fix_key(gga).alias("fix"))
        .agg(min_by(parse_number(gga["altitude"]), "line_no").alias("altitude"))
    )
    rmc_fixes = (
        group_and_sort(lines, ["file_id"], ["line_no"])
        .where(_is_valid_sentence("RMC"))
        .transform(_with_fix)
    )
    return (
        drop_consecutive_duplicates(
            rmc_fixes.where(col("valid") & isnotnull("ts") & non_zero())
        )
        .rows.join(altitudes, ["file_id", "fix"], "left")
        .select(
            "file_id", "line_no", "user_id", "lat", "lon", "altitude", "speed", "ts"
        )
        .fillna(0.0, ["altitude", "speed"])
    )


def _with_fix(lines: DataFrame) -> DataFrame:
    rmc = _get_field_columns(RMC_FIELDS)
    raw_ts = concat(rmc["date"], lit(" "), rmc["time"])
    iso_ts = when(
        raw_ts.rlike(_DATETIME_PATTERN),
        regexp_replace(raw_ts, _DATETIME_PATTERN, "20$3-$2-$1T$4:$5:$6Z"),
    )
    return with_columns_no_pushdown(
        _split_fields(lines),
        valid=rmc["validity"] == "A",
        fix=_build_fix_key(rmc),
        lat=_to_decimal_degrees(rmc["lat"], rmc["north_south"], "N", "S"),
        lon=_to_decimal_degrees(rmc["lon"], rmc["east_west"], "E", "W"),
        speed=parse_number(rmc["knots"]) * METRES_PER_NAUTICAL_MILE / SECONDS_PER_HOUR,
        ts=iso_ts.try_cast("timestamp"),
    )


def _compute_xor_checksums(bodies: pa.Array) -> pa.Array:
    """XOR the bytes of each sentence body. Spark has no built-in for this, and a SQL fold takes three times as long."""
    bodies = bodies.cast(pa.large_binary())
    _, offsets, data = bodies.buffers()
    offsets = np.frombuffer(offsets, np.int64)[bodies.offset :][: len(bodies) + 1]
    prefix_xor = np.bitwise_xor.accumulate(
        np.append(np.uint8(0), np.frombuffer(data or b"", np.uint8))
    )
    return pa.array(prefix_xor[offsets[1:]] ^ prefix_xor[offsets[:-1]], pa.int32())


def _extract_body() -> Column:
    return expr("substr(line, 2, length(line) - 4)")


def _is_valid_sentence(sentence_type: str) -> Column:
    return expr(f"verdict = 'sound' AND kind = '{sentence_type}'")


def _split_fields(lines: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(lines, fields=split(_extract_body(), ","))


def _get_field_columns(field_names: tuple[str, ...]) -> dict[str, Column]:
    return {name: get("fields", index) for index, name in enumerate(field_names)}


def _build_fix_key(fields: dict[str, Column]) -> Column:
    return concat_ws(",", *(fields[name] for name in _FIX_KEY_FIELDS))


def _to_decimal_degrees(
    text: Column, hemisphere: Column, positive: str, negative: str
) -> Column:
    degrees, minutes = (
        regexp_extract(text, _DEGREES_MINUTES_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    return (degrees + minutes / 60) * when(hemisphere == positive, 1).when(
        hemisphere == negative, -1
    )
