import random
from itertools import pairwise

from odograph.operators import graphs
from tests import brute_force
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal


def test_connected_components_of_chains_stars_and_self_loops_are_computed_per_graph(
    spark, slice_at
):
    slice_at(60)
    rng = random.Random(4)
    nodes = rng.sample(range(-(2**61), 2**61), 200)
    edges = {
        1: [*pairwise(nodes[:150]), *((nodes[150], node) for node in nodes[151:])],
        2: [tuple(rng.sample(nodes, 2)) for _ in range(90)],
    }
    rows = [(graph, *edge) for graph in edges for edge in edges[graph]] + [(3, 7, 7)]
    expected = [
        (graph, *assignment)
        for graph in edges
        for assignment in brute_force.find_connected_components(edges[graph]).items()
    ]
    assert_rows_equal(
        graphs.connected_components(
            make_dataframe(spark, rows, "graph long, a long, b long"), ["graph"]
        ),
        expected,
    )


def test_shortest_paths_can_leave_and_reenter_tiles(spark):
    rng = random.Random(6)
    cells = [(lat, lon) for lat in range(-4, 4) for lon in range(60, 68)]
    edge_costs = {
        tuple(rng.sample(cells, 2)): float(rng.randrange(30)) for _ in range(220)
    }
    min_costs = {cells[0]: 0.0}
    for _ in cells:
        for (source, target), cost in edge_costs.items():
            if source in min_costs and min_costs[source] + cost <= min_costs.get(
                target, 45
            ):
                min_costs[target] = min_costs[source] + cost

    schema = "from_lat int, from_lon int, cell_lat int, cell_lon int, cost double"
    edges_df = make_dataframe(
        spark,
        [(*source, *target, cost) for (source, target), cost in edge_costs.items()],
        schema,
    )
    result_df = graphs.shortest_path_costs(
        make_dataframe(spark, cells[:1], "cell_lat int, cell_lon int"),
        edges_df,
        limit=45,
    )
    assert 10 < len(min_costs) < len(cells)
    assert_rows_equal(result_df, [(*cell, cost) for cell, cost in min_costs.items()])
