"""Point-in-polygon lookups against user-defined areas, implemented as equi-joins.

Areas range in size from a driveway to a region. Each is indexed by the device it applies to and by the cells of
the finest grid in which its bounding box spans at most two by two cells. A position is looked up in its own cell
at every grid level in use. Polygons are split into horizontal bands of a few edges each, so the even-odd test reads
only the edges in the position's band. Decimal arithmetic ensures that positions on an edge are detected exactly.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
)

from odograph.functions.positions import wrap_longitude
from odograph.workspace import stored

_DEGREES_TYPE = "decimal(16, 12)"
_EDGES_PER_BAND = 8
# A grid of level n has 2^n cells around the globe. Using every second level halves the lookups per position.
_FINEST_LEVEL, _LEVEL_STEP = 18, 2
_CELL_COLUMNS = ["level", "cell_x", "cell_y", "watched"]

# Positive if the position (x, y) lies west of the edge. Edge endpoints are ordered by ascending latitude.
_CROSS_PRODUCT_SQL = "((e.x2 - e.x1) * (y - e.y1) - (e.y2 - e.y1) * (x - e.x1))"
_POINT_IN_POLYGON_SQL = f"""
    exists(edges, e -> y >= e.y1 AND y <= e.y2 AND x >= least(e.x1, e.x2) AND x <= greatest(e.x1, e.x2) AND {_CROSS_PRODUCT_SQL} = 0)
    OR size(filter(edges, e -> y >= e.y1 AND y < e.y2 AND {_CROSS_PRODUCT_SQL} > 0)) % 2 = 1"""


@dataclass(frozen=True)
class AreaIndex:
    """A spatial index of areas. Within an area, ``x`` is degrees east of its first vertex and ``y`` is latitude."""

    cells: DataFrame
    bands: DataFrame
    levels: list[int]

    @classmethod
    def of(cls, areas: DataFrame) -> Self:
        """Index areas with at least three vertices, all with valid coordinates. Edges are straight in lat/lon space."""
        has_valid_coords = "forall(corners, corner -> abs(corner.lat) <= 90 AND abs(corner.lon) <= 180)"
        valid_areas = areas.where(f"size(corners) >= 3 AND {has_valid_coords}").select(
            "area_id",
            coalesce(col("user_id").cast("string"), lit("")).alias("watched"),
            get("corners", 0)["lon"].try_cast(_DEGREES_TYPE).alias("origin"),
            "corners",
        )
        local_vertices = transform(
            "corners",
            lambda vertex: struct(*_to_local_xy(vertex["lat"], vertex["lon"])),
        )
        polygons = stored(valid_areas.withColumn("corners", local_vertices)).selectExpr(
            "*",
            *("array_min(corners.x) AS west", "array_max(corners.x) AS east"),
            *("array_min(corners.y) AS south", "array_max(corners.y) AS north"),
            f"ceil(size(corners) / {_EDGES_PER_BAND}) AS bands",
        )
        cells = stored(_cells(polygons.drop("corners")))
        return cls(
            cells,
            stored(_build_edge_bands(polygons)),
            [level for (level,) in cells.select("level").distinct().collect()],
        )

    def locate(self, points: DataFrame) -> DataFrame:
        """Add ``areas``: sorted IDs of the areas that apply to the device and contain the point, boundary included."""
        point_keys = ["user_id", "lat", "lon"]
        lookups = (
            points.select(*point_keys)
            .withColumn("level", explode(lit(self.levels).cast("array<int>")))
            .withColumn(
                "watched", explode(array(col("user_id").cast("string"), lit("")))
            )
            .withColumns(
                {
                    "cell_x": _wrap_grid_index(_grid_index(col("lon"))),
                    "cell_y": _grid_index(col("lat")),
                }
            )
        )
        matches = (
            lookups.join(self.cells, _CELL_COLUMNS)
            .select("*", *_to_local_xy(col("lat"), col("lon")))
            .where("x >= west AND x <= east AND y >= south AND y <= north")
            .withColumn("band", _band_index("y"))
            .join(self.bands, ["area_id", "band"])
            .where(_POINT_IN_POLYGON_SQL)
            .groupBy(*point_keys)
            .agg(sort_array(collect_set("area_id")).alias("areas"))
        )
        return points.join(matches, point_keys, "left").withColumn(
            "areas", coalesce("areas", array())
        )


def _to_local_xy(lat: Column, lon: Column) -> tuple[Column, Column]:
    lon_offset = wrap_longitude(lon.try_cast(_DEGREES_TYPE) - col("origin"))
    return lon_offset.cast(_DEGREES_TYPE).alias("x"), lat.try_cast(_DEGREES_TYPE).alias(
        "y"
    )


def _grid_index(degrees: Column) -> Column:
    return floor(degrees.cast("double") * F.pow(2.0, "level") / 360)


def _wrap_grid_index(index: Column) -> Column:
    return pmod(index, F.pow(2.0, "level").cast("long"))


def _band_index(y: str) -> Column:
    return expr(f"floor(double({y} - south) * bands / (double(north - south) + 1e-9))")


def _cells(bounding_boxes: DataFrame) -> DataFrame:
    def explode_indices(low: str, high: str) -> Column:
        # The margin allows for rounding when a position is cast to the decimal type.
        return explode(
            sequence(
                _grid_index(expr(f"{low} - 1e-9")), _grid_index(expr(f"{high} + 1e-9"))
            )
        )

    max_level = expr(
        "log2(360 / greatest(double(east - west), double(north - south), 1e-9))"
    )
    level = least(
        floor(max_level / _LEVEL_STEP) * _LEVEL_STEP, lit(_FINEST_LEVEL)
    ).cast("int")
    return (
        bounding_boxes.withColumn("level", level)
        .withColumn("cell_x", explode_indices("origin + west", "origin + east"))
        .withColumn("cell_y", explode_indices("south", "north"))
        .withColumn("cell_x", _wrap_grid_index(col("cell_x")))
    )


def _build_edge_bands(polygons: DataFrame) -> DataFrame:
    vertex_pairs = "transform(corners, (corner, nth) -> struct(corner AS a, corners[(nth + 1) % size(corners)] AS b))"
    edge_template = "struct({0}.x AS x1, {0}.y AS y1, {1}.x AS x2, {1}.y AS y2)"
    return (
        polygons.selectExpr(
            "area_id", "south", "north", "bands", f"inline({vertex_pairs})"
        )
        .withColumn(
            "edge",
            expr(
                f"if(a.y <= b.y, {edge_template.format(*'ab')}, {edge_template.format(*'ba')})"
            ),
        )
        .withColumn(
            "band", explode(sequence(_band_index("edge.y1"), _band_index("edge.y2")))
        )
        .groupBy("area_id", "band")
        .agg(collect_list("edge").alias("edges"))
    )
