"""Connected components and shortest paths.

Advancing one edge per Spark job would take as many jobs as the longest path has edges. Both
algorithms instead solve bounded subgraphs inside tasks and iterate only on connections between subgraphs.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from odograph.operators.batches import iter_complete_groups
from odograph.operators.ordering import group_and_sort
from odograph.workspace import stored

# Shortest paths are solved in square tiles of 2^6 by 2^6 grid cells.
_TILE_BITS = 6


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each endpoint of the edges ``(a, b)`` with ``component``, the smallest ``node`` it is connected to.

    ``keys`` partition the edges into independent graphs of any size. Isolated nodes are omitted.
    """
    if not keys:
        return connected_components(
            edges.withColumn("_graph", lit(0)), ["_graph"]
        ).drop("_graph")
    normalised = edges.where("a <> b").select(
        *keys, greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    graphs = group_and_sort(stored(normalised.distinct()), keys, ["a", "b"])
    partition_keys = graphs.slice_keys
    schema = (
        StructType([edges.schema[key] for key in keys])
        .add("node", "long")
        .add("component", "long")
    )
    labelled = (
        graphs.rows.repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys)
        .mapInArrow(
            partial(_label_local_components, keys=list(keys), parts=partition_keys),
            schema,
        )
    )
    if not graphs.is_cut:
        return labelled

    # A node shared by several subgraphs connects its local labels. Recurse on this smaller graph of labels.
    labelled = stored(labelled)
    min_labels = stored(
        labelled.groupBy(*keys, "node").agg(F.min("component").alias("b"))
    )
    merged = connected_components(
        labelled.withColumnRenamed("component", "a").join(min_labels, [*keys, "node"]),
        keys,
    )
    relabelled = min_labels.join(
        merged.withColumnRenamed("node", "b"), [*keys, "b"], "left"
    )
    return relabelled.select(
        *keys, "node", coalesce("component", "b").alias("component")
    )


def with_component(
    df: DataFrame,
    components: DataFrame,
    keys: Sequence[str],
    node_col: str,
    out_col: str,
) -> DataFrame:
    """Add the component of ``node_col`` as ``out_col``. An isolated node is its own component."""
    labels = components.withColumnsRenamed(
        {"node": node_col, "component": "_component"}
    )
    joined = df.join(labels, [*keys, node_col], "left")
    return joined.withColumn(out_col, coalesce("_component", node_col)).drop(
        "_component"
    )


def _label_local_components(
    batches: Iterator[pa.RecordBatch], keys: list[str], parts: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for edges, group_starts in iter_complete_groups(batches, parts):
        # Nodes are indexed by subgraph and then by value, so a component's smallest index is its smallest node.
        values, rank = np.unique(
            np.append(edges["a"].to_numpy(), edges["b"].to_numpy()), return_inverse=True
        )
        group_offsets = np.tile(
            np.repeat(group_starts, np.diff(group_starts, append=len(edges))), 2
        )
        nodes, endpoints = np.unique(
            group_offsets * len(values) + rank, return_inverse=True
        )
        node_values = values[nodes % len(values)]
        roots = compute_component_labels(*np.split(endpoints, 2), len(nodes))
        labels = edges.select(keys).take(nodes // len(values))
        labels = labels.append_column("node", [node_values]).append_column(
            "component", [node_values[roots]]
        )
        yield from labels.to_batches()


def compute_component_labels(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's component, given the edges ``(a, b)``.

    Uses vectorised union-find: link each tree to its smallest neighbour and compress paths until no edge spans trees.
    """
    parent = np.arange(num_nodes)
    while (spans_trees := parent[a] != parent[b]).any():
        a = parent[a[spans_trees]]
        b = parent[b[spans_trees]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def shortest_path_costs(
    sources: DataFrame, edges: DataFrame, limit: float
) -> DataFrame:
    """Return the minimum total ``cost``, up to ``limit``, from any source to each grid cell ``(cell_lat, cell_lon)``.

    Each edge is directed from ``(from_lat, from_lon)`` to ``(cell_lat, cell_lon)`` and has a non-negative ``cost``.
    """
    cell_keys = ["cell_lat", "cell_lon"]
    edges = stored(
        edges.where(col("cost") <= limit).withColumn(
            "tile", _tile_id("from_lat", "from_lon")
        )
    )
    reached = sources.select(
        *cell_keys, lit(0.0).alias("cost"), lit(True).alias("pending")
    )
    while not (
        frontier := reached.where("pending").withColumn("tile", _tile_id(*cell_keys))
    ).isEmpty():
        new_costs = (
            frontier.groupBy("tile")
            .cogroup(
                edges.join(frontier.select("tile"), "tile", "left_semi").groupBy("tile")
            )
            .applyInPandas(
                lambda tile_sources, tile_edges: _run_tile_dijkstra(
                    tile_sources, tile_edges, limit
                ),
                "cell_lat int, cell_lon int, cost double, pending boolean",
            )
        )
        by_cell = (
            reached.withColumn("pending", lit(False))
            .unionByName(new_costs)
            .groupBy(*cell_keys)
        )
        reached = stored(
            by_cell.agg(F.min(struct("cost", "pending")).alias("best")).select(
                *cell_keys, "best.*"
            )
        )
    return reached.drop("pending")


def _tile_id(lat: str, lon: str) -> Column:
    return shiftleft(shiftright(lat, _TILE_BITS).cast("long"), 32) + shiftright(
        lon, _TILE_BITS
    )


def _run_tile_dijkstra(
    sources: pd.DataFrame, edges: pd.DataFrame, limit: float
) -> pd.DataFrame:
    """Run Dijkstra's algorithm on the outgoing edges of one tile's cells. Cells in other tiles stay pending."""
    adjacency = defaultdict(list)
    for edge in edges.itertuples():
        adjacency[edge.from_lat, edge.from_lon].append(
            (edge.cost, (edge.cell_lat, edge.cell_lon))
        )
    queue = sorted(
        (source.cost, (source.cell_lat, source.cell_lon))
        for source in sources.itertuples()
    )
    tile = [coord >> _TILE_BITS for coord in queue[0][1]]
    min_costs = {}
    while queue:
        cost, cell = heapq.heappop(queue)
        if cost <= limit and cell not in min_costs:
            min_costs[cell] = cost
            for edge_cost, neighbour in adjacency[cell]:
                heapq.heappush(queue, (cost + edge_cost, neighbour))
    rows = [
        (*cell, cost, [coord >> _TILE_BITS for coord in cell] != tile)
        for cell, cost in min_costs.items()
    ]
    return pd.DataFrame(rows, columns=["cell_lat", "cell_lon", "cost", "pending"])
