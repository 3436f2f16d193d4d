"""Estimate terrain elevation from the altitudes that receivers report."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    try_divide,
    when,
)

from odograph.functions.positions import grid_index
from odograph.operators.joins import join_lookup
from odograph.workspace import stored

# The finest cells span about 50 m north to south. Cell width quadruples at each level, up to 32 degrees.
_CELLS_PER_DEGREE = 2048
_LEVELS = list(range(0, 17, 2))
_CELL_COLUMNS = ["row", "column"]


def known_altitude() -> Column:
    """Return the altitude, or null where the device reported 0 for a missing value."""
    return when(col("altitude") != 0, col("altitude"))


@dataclass(frozen=True)
class TerrainModel:
    """Mean altitudes on a hierarchical grid. A position gets the mean of the finest populated cell containing it."""

    squares: DataFrame
    overall_mean: float

    @classmethod
    def fit(cls, points: DataFrame) -> Self:
        """Fit the model. ``points`` must have valid coordinates."""
        finest_cells = (
            _with_grid_cell(points.where(isnotnull(known_altitude())))
            .groupBy(*_CELL_COLUMNS)
            .agg(F.sum("altitude").alias("total"), count("*").alias("points"))
        )
        cell_totals = stored(
            _explode_levels(finest_cells)
            .groupBy("square")
            .agg(F.sum("total").alias("total"), F.sum("points").alias("points"))
        )
        overall_mean = cell_totals.agg(
            try_divide(F.sum("total"), F.sum("points"))
        ).first()[0]
        return cls(
            cell_totals.selectExpr("square", "total / points AS mean"),
            overall_mean or 0.0,
        )

    def predict(self, points: DataFrame) -> DataFrame:
        """Add ``predicted_altitude``, with one lookup per distinct finest-level cell rather than per point."""
        cell_altitudes = (
            _explode_levels(_with_grid_cell(points).select(*_CELL_COLUMNS).distinct())
            .join(self.squares, "square")
            .groupBy(*_CELL_COLUMNS)
            .agg(min_by("mean", "square.level").alias("predicted_altitude"))
        )
        predictions = join_lookup(
            _with_grid_cell(points), cell_altitudes, _CELL_COLUMNS, "left"
        ).drop(*_CELL_COLUMNS)
        return predictions.fillna(self.overall_mean, ["predicted_altitude"])


def _with_grid_cell(points: DataFrame) -> DataFrame:
    row, column = (grid_index(name, _CELLS_PER_DEGREE) for name in ("lat", "lon"))
    return points.withColumns({"row": row, "column": column})


def _explode_levels(finest_cells: DataFrame) -> DataFrame:
    cell_key = expr(
        "struct(level, shiftright(row, level) AS row, shiftright(column, level) AS column)"
    )
    return finest_cells.withColumn("level", explode(lit(_LEVELS))).withColumn(
        "square", cell_key
    )
