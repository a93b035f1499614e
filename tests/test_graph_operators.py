"""Compare graph operators with brute-force results on graphs with hubs, cycles and long chains."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy
import pytest

from tabletrace.operators import propagation
from tabletrace.operators.components import (
    connected_components,
    strongly_connected_components,
)
from tabletrace.operators.hierarchy import aggregate_descendants
from tabletrace.scratch import checkpointed_with
from tests.support import assert_rows


def generate_test_edges() -> set[tuple[int, int]]:
    rng = Random(5)
    sparse = {(rng.randrange(60), rng.randrange(60)) for _ in range(75)}
    chain = {(node, node + 1) for node in range(100, 170)} | {(3, 100), (150, 120)}
    hub = {(node, 200) for node in range(201, 241)} | {
        (200, node) for node in range(236, 260)
    }
    linked_pairs = {(n, n + 1) for n in range(300, 311)} | {
        (n + 1, n) for n in range(300, 311, 2)
    }
    return sparse | chain | hub | linked_pairs | {(170, 201), (400, 400)}


EDGES = generate_test_edges()
NODES = sorted({node for edge in EDGES for node in edge})
SEEDS = [3, 7, 11, 140, 205, 238, 304, 999]


def compute_hop_distances(start: int, edges=EDGES) -> dict[int, int]:
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            target for source, target in edges if source in frontier
        } - distances.keys()
        hops += 1
    return distances


def create_edges_df(spark, edges=EDGES):
    return spark.createDataFrame(sorted(edges), "source INT, target INT")


def create_seeds_df(spark):
    return spark.createDataFrame([(seed,) for seed in SEEDS], "node INT")


EXPECTED_REACHABILITY = [
    (node, seed, hops)
    for seed in SEEDS
    for node, hops in compute_hop_distances(seed).items()
]


@pytest.mark.usefixtures("as_if_large")
def test_find_all_origins(spark):
    assert_rows(
        propagation.find_all_origins(create_edges_df(spark), create_seeds_df(spark)),
        EXPECTED_REACHABILITY,
    )


def test_finalized_labels_are_evicted_from_state_in_hub_chain(spark, monkeypatch):
    hubs = range(100, 900, 100)
    fan_in_edges = {(hub + n, hub) for hub in hubs for n in range(1, 20)}
    fan_out_edges = {(100, 1000 + n) for n in range(200)}
    edges = fan_in_edges | fan_out_edges | {(hub, hub + 100) for hub in hubs}
    seeds = [(source,) for source, _ in fan_in_edges]
    state_sizes = []

    def checkpoint_spy(df, **aggregates):
        checkpointed_df, metrics = checkpointed_with(
            df, n_rows="count(1)", **aggregates
        )
        state_sizes.append(metrics["n_rows"])
        return checkpointed_df, metrics

    monkeypatch.setattr(propagation, "checkpointed_with", checkpoint_spy)
    origins_df = propagation.find_all_origins(
        create_edges_df(spark, edges), spark.createDataFrame(seeds, "node INT")
    )
    expected = [
        (n, seed, hops)
        for (seed,) in seeds
        for n, hops in compute_hop_distances(seed, edges).items()
    ]
    assert_rows(origins_df, expected)
    # The first hub's fan-out nodes have most labels. Only one iteration holds them; more follow it.
    (peak_index,) = (
        index for index, size in enumerate(state_sizes) if size > len(expected) / 2
    )
    assert peak_index < len(state_sizes) - 2


def test_find_nearest_origin(spark):
    farthest_first = sorted(
        EXPECTED_REACHABILITY, key=lambda row: (row[2], row[1]), reverse=True
    )
    nearest = {row[0]: row for row in farthest_first}.values()
    assert_rows(
        propagation.find_nearest_origin(create_edges_df(spark), create_seeds_df(spark)),
        nearest,
    )


def test_longest_path_lengths(spark):
    dag_edges = {(source, target) for source, target in EDGES if source < target}
    path_lengths = {}
    for node in sorted({node for edge in dag_edges for node in edge}):
        path_lengths[node] = max(
            (path_lengths[s] + 1 for s, t in dag_edges if t == node), default=0
        )
    assert_rows(
        propagation.longest_path_lengths(create_edges_df(spark, dag_edges)),
        path_lengths.items(),
    )


@pytest.mark.usefixtures("either_size")
def test_solve_linear_matches_numpy(spark):
    out_degree = Counter(source for source, _ in EDGES)
    weights = [(source, target, 0.85 / out_degree[source]) for source, target in EDGES]
    matrix = numpy.eye(len(NODES))
    for source, target, weight in weights:
        matrix[NODES.index(target), NODES.index(source)] -= weight
    solution_df = propagation.solve_linear(
        spark.createDataFrame(
            [(node, 0.15) for node in NODES], "node INT, base DOUBLE"
        ),
        spark.createDataFrame(weights, "source INT, target INT, weight DOUBLE"),
        tolerance=1e-10,
    )
    expected = numpy.linalg.solve(matrix, numpy.full(len(NODES), 0.15))
    assert dict(solution_df.collect()) == pytest.approx(
        dict(zip(NODES, expected, strict=True)), rel=1e-8
    )


@pytest.mark.usefixtures("as_if_large")
def test_connected_components(spark):
    undirected_edges = EDGES | {(target, source) for source, target in EDGES}
    components = {node: compute_hop_distances(node, undirected_edges) for node in NODES}
    expected = [
        (node, min(members), len(members)) for node, members in components.items()
    ]
    assert_rows(connected_components(create_edges_df(spark)), expected)


@pytest.mark.usefixtures("either_size")
def test_strongly_connected_components(spark):
    reachable = {node: compute_hop_distances(node) for node in NODES}
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in NODES
    }
    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]
    assert_rows(strongly_connected_components(create_edges_df(spark)), expected)


def test_empty_graph_has_no_components(spark):
    assert_rows(strongly_connected_components(create_edges_df(spark, set())), [])
    assert_rows(connected_components(create_edges_df(spark, set())), [])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("with_loops", [False, True])
def test_aggregate_descendants(spark, with_loops):
    rng = Random(9)
    parents = {node: rng.choice([node - 1] * 8 + [node // 2]) for node in range(1, 90)}
    if with_loops:
        cycle = rng.sample(range(100, 137), 37)
        parents |= dict(zip(cycle, cycle[1:] + cycle[:1], strict=True))
        parents |= {node: rng.randrange(100, node) for node in range(137, 190)}
        parents |= {200: 200, 201: 200, 210: 211, 211: 210, 220: None}
    amounts = {node: rng.choice([None, -1, 2**31 - 1]) for node in parents} | {
        210: None,
        211: 5,
    }

    descendants_by_node = {node: [] for node in parents}
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
            descendants_by_node[path[-1]].append((len(path) - 1, amounts[node]))
    expected = []
    for node, descendants in descendants_by_node.items():
        depths = [depth for depth, _ in descendants]
        non_null = [amount for _, amount in descendants if amount is not None]
        if descendants:
            expected.append(
                (
                    node,
                    depths.count(1),
                    len(descendants),
                    max(depths),
                    sum(non_null) if non_null else None,
                )
            )

    rows = [(node, parent, amounts[node]) for node, parent in parents.items()]
    assert_rows(
        aggregate_descendants(
            spark.createDataFrame(rows, "node INT, parent INT, amount INT")
        ),
        expected,
    )
