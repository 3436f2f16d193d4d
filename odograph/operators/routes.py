"""Route similarity search and clustering for trips.

A route is the set of grid cells that a trip visits, and routes are compared by Jaccard similarity.
A commute can repeat thousands of times, so both searches avoid an all-pairs comparison of the
routes that share a cell or bucket.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    xxhash64,
)

from odograph.functions.positions import cell_id, has_position
from odograph.operators.graphs import connected_components, with_component
from odograph.operators.joins import join_lookup, skew_join
from odograph.operators.ordering import group_and_sort, row_number
from odograph.operators.tracks import DEVICE_KEYS, DEVICE_TRIP_KEYS
from odograph.workspace import checkpoint_dataframe, stored

ROUTE_SIMILARITY_THRESHOLD = Fraction(3, 5)

# Clears the low eight bits of both grid indices in a cell id, giving a block of at most 65,536 cells.
_BLOCK_MASK = ~(0xFF << 32 | 0xFF)


def route_families(
    points: DataFrame, threshold: Fraction = ROUTE_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Cluster each device's trips into families, the exact connected components of its route similarity graph.

    Identical routes are deduplicated before the search. MinHash candidates are verified first, which connects
    most of each family. The exact search then only compares routes from different components. It relies on
    similar routes sharing one of their rarest cells (prefix filtering; Bayardo, Ma and Srikant, 2007), and
    prunes components whose route sizes or combined cells rule out a match.
    """
    all_blocks = route_blocks(points, DEVICE_KEYS)
    trips = stored(_route_sizes(all_blocks, DEVICE_KEYS, _route_digest()))
    route_keys = ["user_id", "digest"]
    distinct_routes = trips.groupBy(*route_keys, "cells").agg(
        F.min("trip_id").alias("trip_id"), count("*").alias("trips")
    )
    distinct_routes = stored(distinct_routes)
    routes = distinct_routes.select(*DEVICE_TRIP_KEYS, "cells")
    blocks = stored(all_blocks.join(routes, list(DEVICE_TRIP_KEYS), "left_semi"))

    def build_edges(pairs: DataFrame) -> DataFrame:
        return _filter_similar_pairs(
            pairs, blocks, routes, DEVICE_KEYS, threshold
        ).select("user_id", "a", "b")

    def label_components(edges: DataFrame, output_col: str) -> DataFrame:
        return stored(
            with_component(
                routes,
                connected_components(edges, DEVICE_KEYS),
                DEVICE_KEYS,
                "trip_id",
                output_col,
            )
        )

    minhash_edges = checkpoint_dataframe(
        build_edges(_minhash_candidate_pairs(blocks, DEVICE_KEYS, hashes=24))
    )
    cross_group_edges = build_edges(
        _cross_group_candidate_pairs(
            blocks, label_components(minhash_edges, "group"), threshold
        )
    )
    families = label_components(
        minhash_edges.unionByName(cross_group_edges), "family_id"
    ).join(distinct_routes, routes.columns)
    family_sizes = families.groupBy("user_id", "family_id").agg(
        F.sum("trips").alias("family_size")
    )
    family_lookup = join_lookup(
        families, family_sizes, ["user_id", "family_id"]
    ).select(*route_keys, "family_id", "family_size")
    return trips.join(family_lookup, route_keys).drop("digest")


def similar_trips(
    points: DataFrame,
    threshold: Fraction = ROUTE_SIMILARITY_THRESHOLD,
    hashes: int = 48,
) -> DataFrame:
    """Return one similar trip per matched trip, searching the whole fleet.

    The search is approximate and may miss some matches, but the reported similarity is exact.
    """
    blocks = route_blocks(points, [])
    matches = _filter_similar_pairs(
        _minhash_candidate_pairs(blocks, [], hashes),
        blocks,
        _route_sizes(blocks, []),
        [],
        threshold,
    )
    symmetric_matches = matches.selectExpr(
        "stack(2, a, b, b, a) AS (trip_id, match_trip_id)",
        "shared / either AS similarity",
    )
    best_matches = symmetric_matches.groupBy("trip_id").agg(
        F.max(struct("similarity", "match_trip_id")).alias("best")
    )
    return best_matches.select("trip_id", "best.match_trip_id", "best.similarity")


def route_blocks(points: DataFrame, scope_keys: Sequence[str]) -> DataFrame:
    """Collect each trip's cells into one ``members`` array per spatial block, which bounds the array size."""
    cells = (
        points.where(has_position())
        .select(*scope_keys, "trip_id", cell_id().alias("cell"))
        .distinct()
    )
    return stored(_group_cells_into_blocks(cells, [*scope_keys, "trip_id"]))


def _group_cells_into_blocks(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    block = col("cell").bitwiseAND(lit(_BLOCK_MASK)).alias("block")
    return cells.groupBy(*keys, block).agg(collect_set("cell").alias("members"))


def _route_sizes(
    blocks: DataFrame, scope_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return blocks.groupBy(*scope_keys, "trip_id").agg(
        F.sum(size("members")).alias("cells"), *extra_aggs
    )


def _route_digest() -> Column:
    """Aggregate a route's blocks into a 128-bit hash that depends only on its set of cells."""
    hash_parts = (
        bit_xor(xxhash64(lit(seed), sort_array("members"))) for seed in range(2)
    )
    return struct(*hash_parts).alias("digest")


def _ratio_at_least(
    numerator_sql: str, min_ratio: Fraction, denominator_sql: str
) -> Column:
    return expr(
        f"{numerator_sql} * {min_ratio.denominator} >= {denominator_sql} * {min_ratio.numerator}"
    )


def _minhash_candidate_pairs(
    blocks: DataFrame, scope_keys: Sequence[str], hashes: int
) -> DataFrame:
    """Pair each route with one pivot route from each of its MinHash LSH buckets (Broder, 1997).

    Wide bands separate overlapping routes in busy corridors, while narrow bands find isolated pairs.
    The number of pairs scales with the number of trips, regardless of bucket size.
    """
    minhashes = [
        expr(f"min(xxhash64(cell, {seed})) AS h{seed}") for seed in range(hashes)
    ]
    bands = [
        xxhash64(*scope_keys, *(f"h{seed}" for seed in range(start, start + width)))
        for width in (3, 6)
        for start in range(0, hashes - width + 1, 3)
    ]
    signatures = (
        blocks.withColumn("cell", explode("members"))
        .groupBy(*scope_keys, "trip_id")
        .agg(*minhashes)
    )
    buckets = stored(
        signatures.select(
            *scope_keys,
            col("trip_id").alias("a"),
            explode(array(*bands)).alias("bucket"),
        )
    )
    pivots = buckets.groupBy("bucket").agg(
        min_by("a", xxhash64("a", "bucket")).alias("b"), count("*").alias("n")
    )
    return join_lookup(buckets, pivots.where("n > 1"), ["bucket"])


def _prefix_filter_cells(
    blocks: DataFrame, routes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each route's prefix: enough of its rarest cells that any similar route must share one."""
    cells = blocks.select("user_id", "trip_id", explode("members").alias("cell"))
    visit_counts = cells.groupBy("user_id", "cell").agg(count("*").alias("visits"))
    cells_with_counts = join_lookup(cells, visit_counts, ["user_id", "cell"]).join(
        routes, ["user_id", "trip_id"]
    )
    ranked = (
        group_and_sort(
            stored(cells_with_counts), ["user_id", "trip_id"], ["visits", "cell"]
        )
        .along(rank=row_number())
        .own_rows()
    )
    return ranked.where(
        _ratio_at_least("(cells - rank + 1)", threshold, "cells") & (col("visits") > 1)
    ).drop("visits")


def _cross_group_candidate_pairs(
    blocks: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs of routes from different groups that could still meet the similarity threshold."""
    trip_keys = ["user_id", "trip_id"]
    cell_keys = ["user_id", "cell"]
    left_prefixes = stored(_prefix_filter_cells(blocks, groups, threshold))
    right_prefixes = left_prefixes.selectExpr(
        *cell_keys,
        "trip_id AS b",
        "group AS other_group",
        "cells AS b_cells",
        "rank AS b_rank",
    )
    # Prune groups using best-case bounds per cell: the smallest route size and the longest remaining suffix.
    group_bounds = right_prefixes.groupBy(*cell_keys, "other_group").agg(
        F.min("b_cells").alias("b_cells"), expr("max(b_cells - b_rank + 1) AS b_rest")
    )
    group_matches = (
        skew_join(left_prefixes, group_bounds, cell_keys)
        .where("group > other_group")
        .where(_passes_positional_filter("b_rest", threshold))
    )

    group_cells = blocks.join(groups, trip_keys).selectExpr(
        "user_id", "group AS other_group", "explode(members) AS cell"
    )
    group_cells = _group_cells_into_blocks(
        group_cells, ["user_id", "other_group"]
    ).withColumnRenamed("members", "territory")
    candidates = (
        group_matches.select(*trip_keys, "cells", "other_group")
        .distinct()
        .join(blocks, trip_keys)
        .join(group_cells, ["user_id", "other_group", "block"])
        .groupBy(*trip_keys, "cells", "other_group")
        .agg(F.sum(size(array_intersect("members", "territory"))).alias("covered"))
        .where(_ratio_at_least("covered", threshold, "cells"))
    )
    pairs = skew_join(
        stored(candidates.drop("cells").join(left_prefixes, trip_keys)),
        right_prefixes,
        [*cell_keys, "other_group"],
    )
    return pairs.where(
        _passes_positional_filter("b_cells - b_rank + 1", threshold)
    ).withColumnRenamed("trip_id", "a")


def _passes_positional_filter(other_suffix_size: str, threshold: Fraction) -> Column:
    """Check whether a pair can meet the threshold, bounding its overlap by the suffixes from the first shared cell."""
    max_overlap = f"least(cells - rank + 1, {other_suffix_size})"
    return _ratio_at_least(max_overlap, threshold, f"(cells + b_cells - {max_overlap})")


def _filter_similar_pairs(
    pairs: DataFrame,
    blocks: DataFrame,
    routes: DataFrame,
    scope_keys: Sequence[str],
    threshold: Fraction,
) -> DataFrame:
    """Return distinct similar pairs ``a < b`` with their intersection (``shared``) and union (``either``) sizes."""

    def rename_for_join(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnsRenamed(
            {"trip_id": side, "members": f"{side}_members", "cells": f"{side}_cells"}
        )

    return (
        pairs.where("a <> b")
        .select(*scope_keys, least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
        .join(rename_for_join(blocks, "a"), [*scope_keys, "a"])
        .join(rename_for_join(blocks, "b"), [*scope_keys, "b", "block"])
        .groupBy(*scope_keys, "a", "b")
        .agg(F.sum(size(array_intersect("a_members", "b_members"))).alias("shared"))
        .join(rename_for_join(routes, "a"), [*scope_keys, "a"])
        .join(rename_for_join(routes, "b"), [*scope_keys, "b"])
        .withColumn("either", expr("a_cells + b_cells - shared"))
        .where(_ratio_at_least("shared", threshold, "either"))
    )
