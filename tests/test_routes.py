import math
import random
from itertools import combinations_with_replacement

import pytest

from odograph.operators import routes
from odograph.plans import places, places_sql
from tests import brute_force
from tests.builders import column, points
from tests.comparison import assert_rows_equal, collect_sorted_rows, sql_result


def drives(spark, cell_sets):
    """Build one trip per cell set along a street that crosses the prime meridian, which is also a block boundary."""
    cells = [
        (trip_id, cell) for trip_id, route in enumerate(cell_sets) for cell in route
    ]
    return points(
        spark,
        [{"trip_id": trip_id, "lon": (cell - 20.5) / 1000} for trip_id, cell in cells],
    )


def test_route_families_link_transitively_at_exact_jaccard_threshold(spark):
    cell_sets = [{1, 2, 3, 4}, {2, 3, 4, 5}, {3, 4, 5, 6}, {5, 6, 7, 8}]
    assert column(
        routes.route_families(drives(spark, cell_sets)), "family_id", by="trip_id"
    ) == [0, 0, 0, 3]


def test_route_families_match_brute_force_on_overlapping_routes(spark, slice_at):
    slice_at(25)
    rng = random.Random(9)
    cell_ranges = [range(start, start + 14) for start in range(0, 40, 2)] * 9
    cell_sets = [
        set(rng.sample(cell_range, rng.randint(1, 12))) for cell_range in cell_ranges
    ]
    pairs = combinations_with_replacement(enumerate(cell_sets), 2)
    expected = brute_force.find_connected_components(
        (i, j) for (i, a), (j, b) in pairs if 5 * len(a & b) >= 3 * len(a | b)
    )
    assert_rows_equal(
        routes.route_families(drives(spark, cell_sets)).select("trip_id", "family_id"),
        expected.items(),
    )


def test_approx_similar_trips_has_high_recall_and_no_false_positives(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact = {
        (a, b): similarity
        for a, b, similarity in collect_sorted_rows(
            sql_result(data_dir, places_sql.TRIP_SIMILARITIES)
        )
    }
    matches = collect_sorted_rows(places.approx_similar_trips(spark, data_dir))
    assert all(
        similarity >= 0.6 and similarity == pytest.approx(exact[a, b])
        for a, b, similarity in matches
    )
    matched_ids = {a for a, _, _ in matches}
    near_duplicate_ids = {
        a for (a, _), similarity in exact.items() if similarity >= 0.8
    }
    assert len(matched_ids) == len(matches)
    assert len(near_duplicate_ids - matched_ids) <= math.ceil(
        0.01 * len(near_duplicate_ids)
    )
