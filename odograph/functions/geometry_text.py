"""Deterministic GeoJSON and well-known text (WKT) serialization."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, col, concat, lit, to_json, when


def _format_coordinate(col_name: str) -> Column:
    """Format with eight decimals and no exponent; ``to_json`` and a non-ANSI cast would write zero as ``0E-8``."""
    return col(col_name).try_cast("string")


def geojson_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Return ``[lon,lat]``, or null if either coordinate is null."""
    return concat(
        lit("["), _format_coordinate(lon), lit(","), _format_coordinate(lat), lit("]")
    )


def wkt_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Return ``lon lat``, or null if either coordinate is null."""
    return concat(_format_coordinate(lon), lit(" "), _format_coordinate(lat))


def geojson_line(positions_col: str, vertex_count_col: str) -> Column:
    """Build a LineString from comma-separated positions; null if there are fewer than the two RFC 7946 requires."""
    line = concat(lit('{"type":"LineString","coordinates":['), positions_col, lit("]}"))
    return when(col(vertex_count_col) >= 2, line)


def wkt_line(positions_col: str, vertex_count_col: str) -> Column:
    return when(
        col(vertex_count_col) >= 2, concat(lit("LINESTRING("), positions_col, lit(")"))
    )


def geojson_feature(geometry: Column, properties: Column) -> Column:
    """Build a Feature from a serialized geometry and a struct of properties."""
    prefix = lit('{"type":"Feature","properties":')
    return concat(prefix, to_json(properties), lit(',"geometry":'), geometry, lit("}"))


def geojson_collection(features: Column) -> Column:
    """Build a FeatureCollection from an array of serialized Features."""
    prefix = lit('{"type":"FeatureCollection","features":[')
    return concat(prefix, array_join(features, ","), lit("]}"))
