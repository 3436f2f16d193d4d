"""Infer a road map from the fleet's tracks by clustering (based on Edelkamp and Schroedl, 2003).

1. Resample tracks evenly and aggregate the samples into small grid cubes. After this step, the cost of
   building the map scales with road length rather than traffic volume.
2. Cluster cubes into *nodes*, seeding from the highest trip counts so that intersections get nodes first.
3. Link nodes that a trip visits consecutively, excluding shortcuts (the longest side of a triangle). Trips
   that took a shortcut are rerouted along the other two sides.
4. Nodes with a degree other than two are junctions or dead ends. The paths between them are roads.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from odograph.functions import geometry_text
from odograph.functions.geodesy import ecef_to_geodetic
from odograph.functions.numbers import MAX_PLAUSIBLE_SPEED
from odograph.functions.times import seconds_between, utc_hour
from odograph.operators.ordering import (
    OrderedGroups,
    lead_value,
    last_non_null,
    group_and_sort,
    previous,
    running_sum,
)
from odograph.operators.proximity import (
    AXES,
    OTHER_AXES,
    rename_axes_to_other,
    distance_m,
    in_space,
)
from odograph.operators.quantiles import OCCURRENCES, histogram, percentiles
from odograph.operators.tracks import TRIP_KEYS, step_seconds, track_endpoints, tracks
from odograph.schemas import COORDINATE_TYPE
from odograph.workspace import stored

_CUBE_M = 20
# A single task processes a tile's cubes, and later its nodes. The tile size bounds how many there are.
_TILE_M = 10_000


@dataclass(frozen=True)
class RoadMap:
    """A road graph (``junctions`` and ``roads``), with each trip as a sequence of roads (``passages``).

    A junction's ``degree`` is 1 at a dead end, and 2 where a road is only split at a tile boundary.
    A passage's ``status`` is ``snapped``, or ``resumed`` if it is the first after a gap in the track. A track with
    no plausible move between nodes has a single ``unsnapped`` passage with no road.
    """

    junctions: DataFrame
    roads: DataFrame
    passages: DataFrame


def infer_road_map(
    points: DataFrame, node_radius_m: float = 55, max_gap_s: float = 30
) -> RoadMap:
    """Build the road map. Parallel roads closer than about ``node_radius_m`` are merged.

    A step longer than ``max_gap_s`` is treated as a gap and creates no road, since the vehicle may have turned.
    """
    samples = stored(_resample_tracks(points, max_gap_s))
    cubes = stored(_with_node(samples, node_radius_m))
    nodes = stored(
        cubes.groupBy("node", "tile").agg(
            *(expr(f"sum({a} * trips) / sum(trips) AS {a}") for a in AXES)
        )
    )
    moves = stored(
        group_and_sort(samples, TRIP_KEYS, ["ts"])
        .transform(lambda df: df.join(cubes.select("cube", "node"), "cube"))
        .along(a=previous("node"), prev_stretch=previous("stretch"))
        .where("NOT (stretch <=> prev_stretch AND a <=> node)")
        .along(since=previous("ts"))
        .rows.where("stretch = prev_stretch")
        .selectExpr("trip_id", "stretch", "since", "ts", "a", "node AS b")
    )
    links = stored(_build_links(moves, nodes))
    moves = stored(_expand_shortcuts(moves, links))
    links = links.where(isnull("via"))
    endpoints = links.groupBy("a").agg(
        F.count("*").alias("degree"), expr("min(tile) <> max(tile) AS on_border")
    )
    endpoints = stored(endpoints.where("degree <> 2 OR on_border").drop("on_border"))
    legs = stored(
        links.join(endpoints, "a", "left")
        .selectExpr("tile", "a", "b", "length_m", "degree IS NOT NULL AS from_end")
        .groupBy("tile")
        .applyInPandas(
            _trace_roads,
            "start long, second long, leg_no long, a long, b long, length_m double",
        )
        .withColumn("road_id", shiftrightunsigned(xxhash64("start", "second"), 1))
    )
    lat, lon = ecef_to_geodetic(*AXES)
    node_coords = nodes.select(
        "node",
        lat.cast(COORDINATE_TYPE).alias("lat"),
        lon.cast(COORDINATE_TYPE).alias("lon"),
    )
    passages = stored(_build_passages(moves, legs))
    trip_spans = track_endpoints(points, TRIP_KEYS).selectExpr(
        "trip_id", "start_ts AS entered_at", "end_ts AS left_at"
    )
    unsnapped = trip_spans.join(
        passages.where("passage_no = 1"), "trip_id", "left_anti"
    )
    unsnapped = unsnapped.selectExpr("*", "1L AS passage_no", "'unsnapped' AS status")
    return RoadMap(
        junctions=node_coords.join(endpoints, expr("node = a")).selectExpr(
            "node AS junction_id", "lat", "lon", "degree"
        ),
        roads=_build_roads(legs, node_coords, passages),
        passages=passages.unionByName(unsnapped, allowMissingColumns=True),
    )


def travel_times(road_map: RoadMap, prior_passages: int = 2) -> DataFrame:
    """Compute travel times in seconds per road, direction and UTC hour, using only complete traversals.

    ``median_s`` is the hourly median. ``all_day_s`` and ``free_flow_s`` are the median and 15th percentile over
    all hours. ``typical_s``, the routing weight, is the hourly median shrunk towards ``all_day_s`` with a prior
    weight of ``prior_passages``. For hours with no row, use ``all_day_s`` as the estimate.
    """
    road_keys = ["road_id", "forward"]
    hour = utc_hour("entered_at").alias("hour_no")
    roads = road_map.roads.select("road_id", "from_junction", "to_junction", "length_m")
    # Allow for floating-point error: both lengths sum the same legs, but in different orders.
    full_passages = road_map.passages.join(roads, "road_id").where(
        "abs(driven_m - length_m) < 0.01"
    )
    rounded_s = ceil(10 * seconds_between("entered_at", "left_at")) / 10
    counts = histogram(
        full_passages.select(*road_keys, hour, rounded_s.alias("seconds")),
        [*road_keys, "hour_no"],
        "seconds",
    )
    hourly = percentiles(
        counts,
        [*road_keys, "hour_no"],
        "seconds",
        {"median_s": 50},
        F.sum(OCCURRENCES).alias("passages"),
    )
    daily = percentiles(
        counts, road_keys, "seconds", {"all_day_s": 50, "free_flow_s": 15}
    )
    stats = hourly.join(daily, road_keys).join(roads, "road_id")
    return stats.selectExpr(
        *road_keys,
        "hour_no",
        "if(forward, from_junction, to_junction) AS from_junction",
        "if(forward, to_junction, from_junction) AS to_junction",
        *("length_m", "passages", "median_s", "all_day_s", "free_flow_s"),
        f"(passages * median_s + {prior_passages} * all_day_s) / (passages + {prior_passages}) AS typical_s",
    )


def _grid_key(side_m: int, axes: tuple[str, ...] = AXES) -> Column:
    """Pack a cube's grid indices into one integer key. 21 bits per axis are enough to cover the Earth."""
    return expr(
        " + ".join(
            f"shiftleft(floor({a} / {side_m}) + {1 << 20}, {21 * i})"
            for i, a in enumerate(axes)
        )
    )


def _with_step_check(track: OrderedGroups) -> OrderedGroups:
    prev_coords = dict(zip(OTHER_AXES, map(previous, AXES), strict=True))
    steps = track.along(prev_ts=previous("ts"), **prev_coords).with_columns(
        step_m=distance_m()
    )
    return steps.with_columns(
        too_fast=col("step_m") > step_seconds() * MAX_PLAUSIBLE_SPEED
    )


def _resample_tracks(points: DataFrame, max_gap_s: float) -> DataFrame:
    """Interpolate positions at most one cube apart along each plausible step. A ``stretch`` has no gaps or jumps.

    Single-point position spikes are dropped without ending the stretch.
    """
    flagged = _with_step_check(tracks(points).transform(in_space)).along(
        back_too_fast=lead_value("too_fast")
    )
    steps = _with_step_check(
        flagged.where("(too_fast AND back_too_fast) IS NOT TRUE").settled()
    )
    is_plausible = ~col("too_fast") & (step_seconds() <= max_gap_s)
    interpolated_coords = [
        f"other_{axis} + ({axis} - other_{axis}) * part / parts AS {axis}"
        for axis in AXES
    ]
    micros = "unix_micros(prev_ts) + (unix_micros(ts) - unix_micros(prev_ts)) * part div parts"
    return (
        steps.along(
            stretch=last_non_null(when(~coalesce(is_plausible, lit(False)), col("ts")))
        )
        .rows.where(
            is_plausible & (_grid_key(_CUBE_M) != _grid_key(_CUBE_M, OTHER_AXES))
        )
        .withColumn("parts", ceil(col("step_m") / _CUBE_M))
        .withColumn("part", expr("explode(sequence(1, parts))"))
        .selectExpr(
            "trip_id",
            "stretch",
            f"timestamp_micros({micros}) AS ts",
            *interpolated_coords,
        )
        .withColumn("cube", _grid_key(_CUBE_M))
    )


def _with_node(samples: DataFrame, radius_m: float) -> DataFrame:
    centroid = [avg(axis).alias(axis) for axis in AXES]
    cubes = (
        samples.groupBy("cube", "trip_id")
        .agg(*centroid)
        .groupBy("cube")
        .agg(*centroid, F.count("*").alias("trips"))
    )
    cubes = cubes.withColumns({"tile": _grid_key(_TILE_M), "node": col("cube")})
    return cubes.groupBy("tile").applyInPandas(
        lambda tile: _cluster_cubes(tile, radius_m), cubes.schema
    )


def _cluster_cubes(cubes: pd.DataFrame, radius_m: float) -> pd.DataFrame:
    """Cluster cubes greedily and assign each to its nearest node.

    In descending order of trip count, each cube with no node within ``radius_m`` seeds a new node.
    """
    widest_axis = (cubes[list(AXES)].max() - cubes[list(AXES)].min()).idxmax()
    cubes = cubes.sort_values(widest_axis)
    coords = cubes[list(AXES)].to_numpy()
    axis_values = cubes[widest_axis].to_numpy()
    keys = cubes["cube"].to_numpy()
    node_ids = keys.copy()
    min_distances = np.full(len(cubes), np.inf)
    for seed in np.lexsort((keys, -cubes["trips"])):
        if min_distances[seed] > radius_m:
            window = slice(
                *axis_values.searchsorted(
                    [axis_values[seed] - radius_m, axis_values[seed] + radius_m]
                )
            )
            distances = np.linalg.norm(coords[window] - coords[seed], axis=1)
            node_ids[window] = np.where(
                distances < min_distances[window], keys[seed], node_ids[window]
            )
            min_distances[window] = np.minimum(distances, min_distances[window])
    return cubes.assign(node=node_ids)


def _build_links(moves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build links between nodes in both directions. On a triangle's longest side, ``via`` is the opposite node."""
    links = (
        moves.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        .distinct()
        .join(nodes.withColumnRenamed("node", "a"), "a")
        .join(
            rename_axes_to_other(nodes).withColumnsRenamed(
                {"node": "b", "tile": "other_tile"}
            ),
            "b",
        )
        .select(
            "a",
            "b",
            least("tile", "other_tile").alias("tile"),
            distance_m().alias("length_m"),
        )
    )
    # Nodes are spaced apart and links are short, so the adjacency lists stay small.
    adjacency_columns = {
        f"around_{end}": collect_list(struct(other, "length_m")).over(
            Window.partitionBy(end)
        )
        for end, other in ("ab", "ba")
    }
    via = """array_min(array_intersect(filter(around_a, link -> link.length_m < length_m).b,
                                       filter(around_b, link -> link.length_m < length_m).a))"""
    return (
        links.withColumns(adjacency_columns)
        .withColumn("via", expr(via))
        .drop(*adjacency_columns)
    )


def _expand_shortcuts(moves: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each shortcut move with moves through its ``via`` nodes, splitting the duration equally.

    The replacements may be shortcuts themselves. They are strictly shorter each iteration, so the loop terminates.
    """
    shortcuts = links.where(isnotnull("via")).select("a", "b", "via")
    legs = shortcuts.selectExpr("a AS start", "b AS end", "'' AS place", "*")
    split_sql = """inline(if(via IS NULL, array(struct(place, a, b)),
                          array(struct(place || '0' AS place, a, via AS b),
                                struct(place || '1' AS place, via AS a, b))))"""
    while not legs.where(isnotnull("via")).isEmpty():
        legs = stored(
            legs.selectExpr("start", "end", split_sql).join(
                shortcuts, ["a", "b"], "left"
            )
        )
    sorted_stops = sort_array(collect_list(struct("place", "b")))["b"].alias("stops")
    detours = stored(
        legs.groupBy("start", "end")
        .agg(sorted_stops)
        .withColumnsRenamed({"start": "a", "end": "b"})
    )

    def interpolate_ts(stops_passed: str) -> str:
        elapsed = (
            f"(unix_micros(ts) - unix_micros(since)) * {stops_passed} div size(stops)"
        )
        return f"timestamp_micros(unix_micros(since) + {elapsed})"

    return (
        moves.join(detours, ["a", "b"], "left")
        .withColumn("stops", coalesce("stops", array("b")))
        .select("*", posexplode("stops").alias("nth", "stop"))
        .selectExpr(
            *(
                "trip_id",
                "stretch",
                "nth",
                "nvl(get(stops, nth - 1), a) AS a",
                "stop AS b",
            ),
            *(
                f"{interpolate_ts('nth')} AS since",
                f"{interpolate_ts('(nth + 1)')} AS ts",
            ),
        )
    )


def _trace_roads(links: pd.DataFrame) -> pd.DataFrame:
    """Trace one tile's links into roads between endpoints, then trace the remaining cycles that have no junction."""
    unvisited = defaultdict(dict)
    for link in links.itertuples():
        unvisited[link.a][link.b] = link.length_m
    endpoints = set(links["a"][links["from_end"]])
    legs = []
    for start in [*sorted(endpoints), *sorted(unvisited)]:
        while unvisited[start]:
            node, second = start, min(unvisited[start])
            for leg_no in count(1):
                next_node = min(unvisited[node])
                legs.append(
                    (
                        start,
                        second,
                        leg_no,
                        node,
                        next_node,
                        unvisited[node].pop(next_node),
                    )
                )
                del unvisited[next_node][node]
                if next_node in endpoints or next_node == start:
                    break
                node = next_node
    return pd.DataFrame(
        legs, columns=["start", "second", "leg_no", "a", "b", "length_m"]
    )


def _build_passages(moves: DataFrame, legs: DataFrame) -> DataFrame:
    directed_legs = legs.selectExpr(
        "road_id", "length_m", "stack(2, a, b, true, b, a, false) AS (a, b, forward)"
    )
    starts_passage = expr(
        "if(road_id <=> prev_road AND forward <=> was_forward AND stretch <=> prev_stretch, 0, 1)"
    )
    return (
        group_and_sort(moves, TRIP_KEYS, ["ts", "nth"])
        .transform(lambda df: df.join(directed_legs, ["a", "b"]))
        .along(
            prev_road=previous("road_id"),
            was_forward=previous("forward"),
            prev_stretch=previous("stretch"),
        )
        .along(passage_no=running_sum(starts_passage))
        .rows.groupBy("trip_id", "passage_no", "road_id", "forward")
        .agg(
            F.min("since").alias("entered_at"),
            F.max("ts").alias("left_at"),
            F.sum("length_m").alias("driven_m"),
            expr(
                "if(bool_or(stretch <> prev_stretch), 'resumed', 'snapped') AS status"
            ),
        )
    )


def _build_roads(
    legs: DataFrame, node_coords: DataFrame, passages: DataFrame
) -> DataFrame:
    vertices = legs.selectExpr(
        "road_id",
        "stack(2, leg_no, b, length_m, if(leg_no = 1, 0L, NULL), a, 0D) AS (vertex_no, node, length_m)",
    ).where(isnotnull("vertex_no"))
    sorted_vertices = sort_array(
        collect_list(
            struct("vertex_no", geometry_text.geojson_position().alias("text"))
        )
    )
    centre_lines = (
        vertices.join(node_coords, "node")
        .groupBy("road_id")
        .agg(
            min_by("node", "vertex_no").alias("from_junction"),
            max_by("node", "vertex_no").alias("to_junction"),
            F.sum("length_m").alias("length_m"),
            F.count("*").alias("vertices"),
            array_join(sorted_vertices["text"], ",").alias("positions"),
        )
        .withColumn("centre_line", geometry_text.geojson_line("positions", "vertices"))
    )
    trip_counts = passages.groupBy("road_id").agg(
        count_distinct("trip_id").alias("trips")
    )
    return (
        centre_lines.drop("vertices", "positions")
        .join(trip_counts, "road_id", "left")
        .fillna(0, ["trips"])
    )
