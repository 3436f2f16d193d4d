"""Coordinate validation, spatial grid indexing and point-in-polygon tests."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    asinh,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    radians,
    shiftleft,
    tan,
    when,
)

# Grid resolution. A zone spans about 1 km north to south, and a cell about 100 m.
ZONES_PER_DEGREE = 100
CELLS_PER_DEGREE = 1000

Polygon = Sequence[tuple[float, float]]


def in_range(lat: str = "lat", lon: str = "lon") -> Column:
    return expr(f"{lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180")


def non_zero(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that both coordinates are non-zero, since devices report a missing coordinate as 0."""
    return expr(f"{lat} <> 0 AND {lon} <> 0")


def has_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that both coordinates are non-null, non-zero and in range."""
    return non_zero(lat, lon) & in_range(lat, lon)


def wrap_longitude(degrees: Column) -> Column:
    """Wrap a longitude or longitude difference to the range [-180, 180]."""
    return (
        when(degrees > 180, degrees - 360)
        .when(degrees < -180, degrees + 360)
        .otherwise(degrees)
    )


def grid_index(coordinate: str, per_degree: int) -> Column:
    """Return the index of the grid line at or below a coordinate. Exact for the stored decimal values."""
    return expr(f"int(floor({coordinate} * {per_degree}))")


def cell_id(
    lat: str = "lat", lon: str = "lon", per_degree: int = CELLS_PER_DEGREE
) -> Column:
    """Encode a position's grid cell as a single 64-bit id."""
    return shiftleft(grid_index(lat, per_degree).cast("long"), 32) + grid_index(
        lon, per_degree
    )


def web_tile(zoom: int, lat: str = "lat", lon: str = "lon") -> tuple[Column, Column]:
    """Return the x and y of a position's Web Mercator tile. Polar positions are clamped to the edge tiles."""
    num_tiles = 2**zoom
    x = num_tiles * (col(lon).cast("double") + 180) / 360
    y = (
        num_tiles
        * (1 - asinh(tan(radians(greatest(col(lat), lit(-89))))) / math.pi)
        / 2
    )
    return tuple(
        greatest(lit(0), least(floor(coord), lit(num_tiles - 1))).cast("int")
        for coord in (x, y)
    )


def inside_polygon(vertices: Polygon, lat: str = "lat", lon: str = "lon") -> Column:
    """Check whether a position is inside or on a polygon of (lon, lat) vertices, treating degrees as planar.

    Uses eastward ray casting. Decimal arithmetic makes the boundary test exact.
    """
    if len(vertices) < 3:
        raise ValueError("a polygon needs at least three corners")
    decimal_vertices = [(Decimal(f"{x:.8f}"), Decimal(f"{y:.8f}")) for x, y in vertices]

    def in_bbox_sql(coords: Sequence[tuple[Decimal, Decimal]]) -> str:
        xs, ys = zip(*coords, strict=True)
        return f"{lon} >= {min(xs):f} AND {lon} <= {max(xs):f} AND {lat} >= {min(ys):f} AND {lat} <= {max(ys):f}"

    boundary_conditions, crossing_conditions = [], []
    for edge in zip(
        decimal_vertices, [*decimal_vertices[1:], decimal_vertices[0]], strict=True
    ):
        (x1, y1), (x2, y2) = sorted(edge, key=lambda vertex: vertex[1])
        cross_product = (
            f"({x2 - x1:f}) * ({lat} - ({y1:f})) - ({y2 - y1:f}) * ({lon} - ({x1:f}))"
        )
        boundary_conditions.append(f"({in_bbox_sql(edge)} AND {cross_product} = 0)")
        crossing_conditions.append(
            f"({lat} >= {y1:f} AND {lat} < {y2:f} AND {cross_product} > 0)"
        )
    on_boundary = f"array_contains(array({', '.join(boundary_conditions)}), true)"
    crossing_count = (
        f"size(array_remove(array({', '.join(crossing_conditions)}), false))"
    )
    return expr(
        f"{in_bbox_sql(decimal_vertices)} AND ({on_boundary} OR {crossing_count} % 2 = 1)"
    )
