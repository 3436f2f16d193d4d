"""Distance joins implemented as equi-joins on a grid of cubes.

Positions are converted to Earth-centered, Earth-fixed (ECEF) coordinates. A chord is never longer than the
geodesic, so a position's neighbors lie in the few cubes that its search radius intersects, anywhere on the globe.

Dense clusters of positions, such as depots, are first aggregated into small grid cells called *patches*.
Most queries are resolved from a patch's bounding box and one sample point. Only the rest read its members,
and dense patches are first recursively subdivided so that most of their boxes can be pruned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    min_by,
    struct,
    xxhash64,
)

from odograph.functions.geodesy import SHORT_LINE_M, chord_to_arc_m, geodetic_to_ecef
from odograph.operators.joins import skew_join
from odograph.workspace import stored

AXES = ("x", "y", "z")
OTHER_AXES = ("other_x", "other_y", "other_z")

_CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]
_CHORD_LENGTH_SQL = (
    f"sqrt({' + '.join(f'pow({axis} - other_{axis}, 2)' for axis in AXES)})"
)
# At this cube size, each position is replicated to about 2.5 cubes on average.
_CUBE_SIDE_IN_RADII = 6
# Boxes over the member limit are subdivided, down to the precision of the stored positions.
_MAX_BOX_MEMBERS = 64
_MIN_BOX_SIDE_M = 1e-4


def in_space(rows: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add the ECEF coordinates ``x``, ``y`` and ``z``."""
    return rows.withColumns(dict(zip(AXES, geodetic_to_ecef(lat, lon), strict=True)))


def rename_axes_to_other(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed(dict(zip(AXES, OTHER_AXES, strict=True)))


def distance_m() -> Column:
    """Return the geodesic distance between a pair of nearby positions."""
    return chord_to_arc_m(_CHORD_LENGTH_SQL)


def join_within_radius(
    rows: DataFrame, targets: DataFrame, keys: Sequence[str], radius_m: float
) -> DataFrame:
    """Join rows with equal ``keys`` that are at most ``radius_m`` apart. Each pair appears once, with ``distance_m``."""
    pairs = skew_join(
        with_cube(rows, radius_m),
        rename_axes_to_other(explode_to_nearby_cubes(targets, radius_m)),
        ["cube", *keys],
    )
    return pairs.withColumn("distance_m", distance_m()).where(
        col("distance_m") <= radius_m
    )


def prefilter_near_other_owners(
    rows: DataFrame, keys: Sequence[str], owner_col: str, radius_m: float
) -> DataFrame:
    """Cheaply filter out most rows that have no neighbor within the radius with equal keys and a different owner."""
    cube_keys = ["cube", *keys]
    cube_owners = (
        explode_to_nearby_cubes(rows, radius_m)
        .groupBy(*cube_keys)
        .agg((F.min(owner_col) != F.max(owner_col)).alias("several"))
    )
    return (
        with_cube(rows, radius_m)
        .join(stored(cube_owners.where("several")), cube_keys, "left_semi")
        .drop("cube")
    )


def with_patch(rows: DataFrame, radius_m: float) -> DataFrame:
    """Add ``patch``, a grid cell small enough that any two positions in it are within ``radius_m`` of each other."""
    return rows.withColumn("patch", _grid_cube(_patch_side(radius_m)))


def patch_bounding_boxes(
    targets: DataFrame, keys: Sequence[str], radius_m: float
) -> DataFrame:
    """Return each patch's bounding box, replicated to every ``cube`` within the radius of it."""
    return explode_to_nearby_cubes(
        _bounding_boxes(targets, [*keys, "patch"]), radius_m, "low_", "high_"
    )


def with_box_distances(pairs: DataFrame, radius_m: float) -> DataFrame:
    """Add distance bounds to position-box pairs and keep those that may have a member within the radius.

    ``least_m`` is a lower bound on the distance to any member; ``sample_m`` is the distance to one sampled member.
    """
    squared_distance_sql = " + ".join(
        f"pow(greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0), 2)"
        for axis in AXES
    )
    pairs_with_bounds = pairs.withColumns(
        {"least_m": expr(f"sqrt({squared_distance_sql})"), "sample_m": distance_m()}
    )
    return pairs_with_bounds.where(col("least_m") <= radius_m)


def with_candidate_patches(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str], radius_m: float
) -> DataFrame:
    """Return the distinct probes that may have a target within the radius, along with their candidate patches.

    ``nearby`` lists each candidate ``patch`` with ``least_m`` and ``sample_m``. Only a few dozen fit within the radius.
    """
    pairs = with_cube(probes.distinct(), radius_m).join(
        patch_bounding_boxes(targets, keys, radius_m), ["cube", *keys]
    )
    nearby = collect_list(struct("patch", "least_m", "sample_m")).alias("nearby")
    return with_box_distances(pairs, radius_m).groupBy(*probes.columns).agg(nearby)


def find_nearest_candidates(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str], radius_m: float
) -> DataFrame:
    """Join each probe to a subset of its ``patch`` members within the radius, including all tied for nearest.

    While any box has too many members, boxes are subdivided to a quarter of their width. Each probe prunes
    the boxes that are farther away than its nearest sample, which skips most members of a dense patch.
    """
    probe_cols = probes.columns
    box_keys = [*keys, "patch", "box"]
    side = _patch_side(radius_m)
    probes = stored(probes.withColumn("box", col("patch")))
    members = targets.withColumn("box", col("patch"))
    while True:
        members = stored(
            members.join(
                probes.select(*box_keys).distinct(), box_keys, "left_semi"
            ).distinct()
        )
        if (
            side < _MIN_BOX_SIDE_M
            or members.groupBy(*box_keys)
            .count()
            .where(f"count > {_MAX_BOX_MEMBERS}")
            .isEmpty()
        ):
            pairs = probes.join(rename_axes_to_other(members), box_keys).drop("box")
            return pairs.withColumn("distance_m", distance_m()).where(
                col("distance_m") <= radius_m
            )
        side /= 4
        members = members.withColumn("part", _grid_cube(side))
        candidates = with_box_distances(
            probes.join(
                stored(_bounding_boxes(members, [*box_keys, "part"])), box_keys
            ),
            radius_m,
        )
        candidates = candidates.select(
            *probe_cols, col("part").alias("box"), "least_m", "sample_m"
        )
        candidates = candidates.withColumn(
            "to_beat_m", F.min("sample_m").over(Window.partitionBy(*probe_cols))
        )
        probes = stored(
            candidates.where("least_m <= to_beat_m").select(*probe_cols, "box")
        )
        members = members.drop("box").withColumnRenamed("part", "box")


def filter_probes_within_radius(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str], radius_m: float
) -> DataFrame:
    """Return the distinct keys and positions of probes with at least one target within the radius."""
    position_keys = [*keys, *AXES]
    targets = with_patch(targets.select(*position_keys), radius_m)
    candidates = stored(
        with_candidate_patches(probes.select(*position_keys), targets, keys, radius_m)
    )
    has_sample_match = array_min("nearby.sample_m") <= radius_m
    unresolved = candidates.where(~has_sample_match).select(
        *position_keys, explode("nearby.patch").alias("patch")
    )
    refined_matches = (
        find_nearest_candidates(unresolved, targets, keys, radius_m)
        .select(*position_keys)
        .distinct()
    )
    return (
        candidates.where(has_sample_match)
        .select(*position_keys)
        .unionByName(refined_matches)
    )


def with_cube(rows: DataFrame, radius_m: float) -> DataFrame:
    """Add ``cube``, the hashed ID of the grid cube containing each position."""
    side = _cube_side(radius_m)
    return rows.withColumn(
        "cube", xxhash64(*(expr(f"floor({axis} / {side})") for axis in AXES))
    )


def explode_to_nearby_cubes(
    rows: DataFrame, radius_m: float, min_prefix: str = "", max_prefix: str = ""
) -> DataFrame:
    """Replicate each row to every cube within the radius. Joining to ``with_cube`` output yields no duplicate pairs.

    For bounding boxes, pass the column prefixes of the minimum and maximum corners.
    """
    side = _cube_side(radius_m)
    for cube_col, axis in zip(_CUBE_COLUMNS, AXES, strict=True):
        lower = f"({min_prefix}{axis} - {radius_m}) / {side}"
        upper = f"({max_prefix}{axis} + {radius_m}) / {side}"
        rows = rows.withColumn(
            cube_col, expr(f"explode(sequence(floor({lower}), floor({upper})))")
        )
    return rows.withColumn("cube", xxhash64(*_CUBE_COLUMNS)).drop(*_CUBE_COLUMNS)


def _bounding_boxes(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's bounding box, its ``members`` count and one sample point in the ``other_*`` columns."""
    return members.groupBy(*keys).agg(
        count("*").alias("members"),
        *(min_by(axis, xxhash64(*AXES)).alias(f"other_{axis}") for axis in AXES),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )


def _grid_cube(side: float) -> Column:
    return struct(*(floor(col(axis) / side).alias(axis) for axis in AXES))


def _patch_side(radius_m: float) -> float:
    return radius_m / 1.75


def _cube_side(radius_m: float) -> float:
    if not 0 < radius_m <= SHORT_LINE_M:
        raise ValueError(
            f"a distance join reaches from 0 to {SHORT_LINE_M} m, not {radius_m}"
        )
    return _CUBE_SIDE_IN_RADII * radius_m
