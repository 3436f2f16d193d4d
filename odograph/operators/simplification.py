"""Simplify routes to the vertices needed to draw them (Douglas and Peucker, 1973).

Between two retained vertices, the point farthest from the segment joining them is retained if its
distance exceeds the tolerance, and the algorithm recurses on both sides. The two sides are
independent, so a track too large for one task is first split by the same rule using Spark
aggregations, and the resulting pieces are simplified in parallel.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    negative,
    struct,
    when,
)

from odograph.operators.batches import iter_complete_groups
from odograph.operators.ordering import (
    OrderedGroups,
    group_and_sort,
    row_number,
    get_max_rows_per_task,
)
from odograph.operators.tracks import TRIP_KEYS, tracks
from odograph.workspace import stored

# Coordinates are scaled to whole units of the last stored decimal place, so equal distances compare equal.
_UNITS_PER_DEGREE = 10**8
_PIECE = ["trip_id", "piece"]
# Typical routes finish within _EVEN_LEVELS recursion levels. Ranges of up to _SHORT_STRETCH points and blocks
# of up to _BLOCK points are scanned point by point.
_EVEN_LEVELS = 32
_SHORT_STRETCH = 256
_BLOCK = 64

# Squared distance from (x, y) to the segment between (x0, y0) and (x1, y1).
_SQUARED_DISTANCE = """
    CASE WHEN (x - x0) * (x1 - x0) + (y - y0) * (y1 - y0) <= 0 THEN pow(x - x0, 2) + pow(y - y0, 2)
         WHEN (x - x1) * (x1 - x0) + (y - y1) * (y1 - y0) >= 0 THEN pow(x - x1, 2) + pow(y - y1, 2)
         ELSE pow((x - x0) * (y1 - y0) - (y - y0) * (x1 - x0), 2) / (pow(x1 - x0, 2) + pow(y1 - y0, 2))
    END"""


def simplify(points: DataFrame, tolerance_deg: float = 0.0001) -> DataFrame:
    """Return each track's retained vertices, numbered by ``vertex_no``. Degrees are treated as planar coordinates."""
    squared_tolerance = float(round(tolerance_deg * _UNITS_PER_DEGREE)) ** 2
    track = tracks(points)
    pieces = track.rows.select(
        *(
            "trip_id",
            "id",
            "ts",
            _degrees_to_units("lon").alias("x"),
            _degrees_to_units("lat").alias("y"),
        ),
        lit(0).cast("long").alias("piece"),
        lit(False).alias("lent"),
    )
    if track.is_cut or track.whole_rows > get_max_rows_per_task(points.sparkSession):
        simplified = _simplify_partitions(
            _split_long_tracks(pieces, squared_tolerance).repartition(*_PIECE),
            squared_tolerance,
        )
        vertices = group_and_sort(stored(simplified), TRIP_KEYS, ["ts"])
    else:
        vertices = OrderedGroups(
            _simplify_partitions(pieces.repartition(*TRIP_KEYS), squared_tolerance),
            TRIP_KEYS,
            ("ts",),
        )
    return vertices.along(vertex_no=row_number()).rows.select(
        "trip_id",
        "vertex_no",
        "id",
        "ts",
        _units_to_degrees("y").alias("lat"),
        _units_to_degrees("x").alias("lon"),
    )


def _degrees_to_units(col_name: str) -> Column:
    return expr(f"double({col_name} * {_UNITS_PER_DEGREE})")


def _units_to_degrees(col_name: str) -> Column:
    return expr(
        f"CAST(bigint({col_name}) * {1 / _UNITS_PER_DEGREE:.8f} AS DECIMAL(11, 8))"
    )


def _split_long_tracks(pieces: DataFrame, limit: float) -> DataFrame:
    """Split pieces at retained vertices until each fits in one task.

    A piece is keyed by the id of its last point. Its first point is flagged ``lent`` if it duplicates
    the last point of the previous piece.
    """
    max_rows = get_max_rows_per_task(pieces.sparkSession)
    columns, finished = pieces.columns, []
    endpoint_aggs = [
        agg_fn(axis, "ts").alias(f"{axis}{n}")
        for n, agg_fn in enumerate((min_by, max_by))
        for axis in "xy"
    ]
    while True:
        pieces = stored(pieces)
        oversized = stored(
            pieces.groupBy(*_PIECE)
            .agg(count("*").alias("size"), *endpoint_aggs)
            .where(f"size > {max_rows}")
        )
        finished.append(pieces.join(oversized, _PIECE, "left_anti"))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished)
        farthest = F.min(
            struct(negative(expr(_SQUARED_DISTANCE)).alias("nearness"), "ts", "id")
        )
        splits = (
            pieces.join(oversized, _PIECE)
            .groupBy(*_PIECE)
            .agg(
                farthest.alias("far"),
                F.min("ts").alias("first_ts"),
                max_by("id", "ts").alias("last_id"),
            )
        )
        exceeds_tolerance = col("far.nearness") < -limit
        left_piece_id = when(
            exceeds_tolerance & (col("ts") <= col("far.ts")), col("far.id")
        )
        right_piece_id = when(
            ~exceeds_tolerance | (col("ts") >= col("far.ts")), col("last_id")
        )
        pieces = (
            pieces.join(stored(splits), _PIECE)
            .where(exceeds_tolerance | expr("ts = first_ts OR id = last_id"))
            .withColumn("piece", explode(array(left_piece_id, right_piece_id)))
            .where(isnotnull("piece"))
            .withColumn(
                "lent",
                col("lent")
                | (exceeds_tolerance & expr("id = far.id AND piece = last_id")),
            )
            .select(*columns)
        )


def _simplify_partitions(pieces: DataFrame, limit: float) -> DataFrame:
    return pieces.sortWithinPartitions(*_PIECE, "ts").mapInArrow(
        partial(_simplify_batches, limit=limit), pieces.schema
    )


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], limit: float
) -> Iterator[pa.RecordBatch]:
    """Simplify sorted pieces batch by batch, buffering only the piece that may continue in the next batch."""
    for table, start_indices in iter_complete_groups(batches, _PIECE):
        keep_mask = _douglas_peucker_mask(
            table["x"].to_numpy(), table["y"].to_numpy(), start_indices, limit
        )
        yield from table.filter(keep_mask & ~table["lent"].to_numpy()).to_batches()


def _douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, start_indices: np.ndarray, limit: float
) -> np.ndarray:
    """Return the Douglas-Peucker vertex mask for multiple pieces at once. ``limit`` is the squared tolerance.

    On repeated laps each split removes only one lap, so rescanning the remainder every time would be
    quadratic. Ranges that are still long after ``_EVEN_LEVELS`` levels are therefore split using convex hulls.
    """
    keep_mask = np.zeros(len(x), bool)
    keep_mask[start_indices] = keep_mask[start_indices - 1] = True
    pending_indices = _split_levels(
        x, y, keep_mask, np.flatnonzero(~keep_mask), limit, _EVEN_LEVELS
    )
    left_indices, right_indices = map(
        np.unique, _find_enclosing_vertices(keep_mask, pending_indices)
    )
    ranges = list(zip(left_indices.tolist(), right_indices.tolist(), strict=True))
    hull_cache = _ConvexHullCache(x, y)
    while ranges:
        left, right = ranges.pop()
        if right - left > _SHORT_STRETCH:
            distance, farthest = hull_cache.farthest_between(left, right)
            if distance > limit:
                keep_mask[farthest] = True
                ranges += [(left, farthest), (farthest, right)]
    _split_levels(
        x,
        y,
        keep_mask,
        pending_indices[~keep_mask[pending_indices]],
        limit,
        _SHORT_STRETCH,
    )
    return keep_mask


def _find_enclosing_vertices(
    keep_mask: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    vertex_indices = np.flatnonzero(keep_mask)
    next_vertex = vertex_indices.searchsorted(points)
    return vertex_indices[next_vertex - 1], vertex_indices[next_vertex]


def _split_levels(
    x: np.ndarray,
    y: np.ndarray,
    keep_mask: np.ndarray,
    pending_indices: np.ndarray,
    limit: float,
    max_depth: int,
) -> np.ndarray:
    """Run up to ``max_depth`` recursion levels, updating ``keep_mask`` in place. Return the indices still pending."""
    left, right = _find_enclosing_vertices(keep_mask, pending_indices)
    for _ in range(max_depth):
        if not len(pending_indices):
            break
        distances = _squared_distances(x, y, pending_indices, left, right)
        range_starts = np.flatnonzero(np.diff(left, prepend=-1))
        range_sizes = np.diff(range_starts, append=len(left))
        max_distances = np.maximum.reduceat(distances, range_starts).repeat(range_sizes)
        farthest = np.minimum.reduceat(
            np.where(distances == max_distances, pending_indices, len(x)), range_starts
        ).repeat(range_sizes)
        exceeds_tolerance = max_distances > limit
        keep_mask[farthest[exceeds_tolerance]] = True
        is_pending = exceeds_tolerance & (pending_indices != farthest)
        left = np.where(pending_indices > farthest, farthest, left)[is_pending]
        right = np.where(pending_indices < farthest, farthest, right)[is_pending]
        pending_indices = pending_indices[is_pending]
    return pending_indices


def _squared_distances(
    x: np.ndarray,
    y: np.ndarray,
    points: np.ndarray,
    left: np.ndarray | int,
    right: np.ndarray | int,
) -> np.ndarray:
    dx, dy = x[right] - x[left], y[right] - y[left]
    px, py = x[points] - x[left], y[points] - y[left]
    dot = px * dx + py * dy
    length_sq = dx * dx + dy * dy
    perpendicular_sq = (px * dy - py * dx) ** 2 / np.maximum(length_sq, 1)
    return np.where(
        dot <= 0,
        px**2 + py**2,
        np.where(dot >= length_sq, (px - dx) ** 2 + (py - dy) ** 2, perpendicular_sq),
    )


class _ConvexHullCache:
    """Cache of convex hulls for aligned blocks of points, each built lazily from the hulls of its two halves.

    Distance to a segment is a convex function, so its maximum over a block occurs at a hull vertex.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self._x, self._y = x, y
        self._corners: dict[tuple[int, int], np.ndarray] = {}

    def farthest_between(self, left: int, right: int) -> tuple[float, int]:
        """Return the maximum squared distance to the segment between two points, and the first index attaining it."""
        blocks, start = [], left + 1
        while start < right:
            size = min(start & -start, 1 << (right - start).bit_length() - 1)
            end = (
                start + size
                if size >= _BLOCK
                else min(right, start - start % _BLOCK + _BLOCK)
            )
            blocks.append((start, end))
            start = end
        while True:
            candidates = [
                (
                    self._hull(*block)
                    if block[1] - block[0] > _BLOCK
                    else np.arange(*block)
                )
                for block in blocks
            ]
            indices = np.concatenate(candidates)
            distances = _squared_distances(self._x, self._y, indices, left, right)
            farthest = int(indices[distances.argmax()])
            start, end = next(block for block in blocks if farthest < block[1])
            if end - start <= _BLOCK:
                return distances.max(), farthest
            blocks = [(start, (start + end) // 2), ((start + end) // 2, end)]

    def _hull(self, start: int, end: int) -> np.ndarray:
        if (start, end) not in self._corners:
            middle = (start + end) // 2
            is_leaf = end - start <= _BLOCK
            indices = (
                np.arange(start, end)
                if is_leaf
                else np.append(self._hull(start, middle), self._hull(middle, end))
            )
            sorted_points = sorted(
                zip(
                    self._x[indices].tolist(),
                    self._y[indices].tolist(),
                    indices.tolist(),
                    strict=True,
                )
            )
            self._corners[start, end] = np.unique(
                _half_hull(sorted_points) + _half_hull(sorted_points[::-1])
            )
        return self._corners[start, end]


def _half_hull(sorted_points: list[tuple[float, float, int]]) -> list[int]:
    """Return the point indices of the lower or upper hull, using Andrew's monotone chain algorithm."""
    chain: list[tuple[float, float, int]] = []
    for x, y, index in sorted_points:
        while len(chain) >= 2:
            (x0, y0, _), (x1, y1, _) = chain[-2:]
            if (x1 - x0) * (y - y0) > (y1 - y0) * (x - x0):
                break
            chain.pop()
        chain.append((x, y, index))
    return [index for _, _, index in chain]
