"""Parser for plain-text ``latitude,longitude`` lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_replace, split_part, trim

from odograph.functions.numbers import parse_number
from odograph.functions.positions import in_range
from odograph.operators.parsing import with_columns_no_pushdown
from odograph.sources.files import explode_lines

_LEADING_BYTE_ORDER_MARK = "^\ufeff"


def points(files: DataFrame) -> DataFrame:
    """Parse lines that start with a valid coordinate pair. Header lines are dropped wherever they appear."""
    lines = explode_lines(
        files.withColumn(
            "file_text", regexp_replace("file_text", _LEADING_BYTE_ORDER_MARK, "")
        )
    )
    lat, lon = (
        parse_number(trim(split_part("line", lit(","), lit(field)))) for field in (1, 2)
    )
    return (
        with_columns_no_pushdown(lines, lat=lat, lon=lon).where(in_range()).drop("line")
    )
