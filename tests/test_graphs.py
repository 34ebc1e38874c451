import random
from pathlib import Path

import pytest

from tenantferry.operators import graphs
from tests.compare import records
from tests.samples import create_df


def run_traversal(spark, traverse, seeds: list[tuple], edges: list[tuple]) -> dict:
    seeds_df = create_df(spark, "node LONG, distance LONG, origin LONG", seeds)
    visited = records(
        traverse(seeds_df, create_df(spark, "child LONG, parent LONG", edges))
    )
    assert len({row["node"] for row in visited}) == len(visited)
    return {row["node"]: (row["distance"], row["origin"]) for row in visited}


def brute_force_traversal(seeds: list[tuple], edges: list[tuple]) -> dict:
    labels = {}
    queue = list(seeds)
    while queue:
        node, *label = queue.pop(0)
        if node not in labels or tuple(label) < labels[node]:
            labels[node] = tuple(label)
            queue += [
                (dst, label[0] + 1, label[1]) for src, dst in edges if src == node
            ]
    return labels


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record one entry per graph operator iteration: the input files of that step's first argument."""
    files_per_iteration = []

    def spy_on(step):
        return lambda df, *args: files_per_iteration.append(df.inputFiles()) or step(
            df, *args
        )

    for name in ("_improvements", "_large_star"):
        monkeypatch.setattr(graphs, name, spy_on(getattr(graphs, name)))
    return files_per_iteration


def any_file_exists(files_per_iteration: list) -> bool:
    return any(
        Path(file.removeprefix("file://")).exists()
        for files in files_per_iteration
        for file in files
    )


@pytest.mark.parametrize("seed", range(3))
def test_distances_match_brute_force_with_branches_and_cycles(spark, seed):
    rng = random.Random(seed)
    edges = [(node, node - 1) for node in range(1, 150) if rng.random() < 0.96]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(12)] + [
        (7, 7),
        *edges[:5],
    ]
    seeds = [(rng.randrange(150), rng.randrange(2), origin) for origin in range(4)]
    reversed_edges = [(parent, child) for child, parent in edges]
    assert run_traversal(
        spark, graphs.distances_to_descendants, seeds, edges
    ) == brute_force_traversal(seeds, reversed_edges)
    assert run_traversal(
        spark, graphs.distances_to_ancestors, seeds, edges
    ) == brute_force_traversal(seeds, edges)


def test_large_cycle_converges_in_logarithmic_iterations(spark, passes):
    size = 3000
    edges = [(node, (node + 1) % size) for node in range(size)]
    assert run_traversal(spark, graphs.distances_to_ancestors, [(0, 0, 0)], edges) == {
        n: (n, 0) for n in range(size)
    }
    assert len(passes) <= 13
    assert not any_file_exists(passes)


def test_chain_branching_at_every_node_is_fully_traversed(spark, passes):
    edges = [(node, parent) for node in range(1, 21) for parent in (node - 1, -node)]
    assert run_traversal(
        spark, graphs.distances_to_descendants, [(0, 0, 0)], edges
    ) == {n: (n, 0) for n in range(21)}
    assert max(map(len, passes[8:])) <= max(map(len, passes[:8]))


def get_components(spark, edges: list[tuple]) -> dict:
    component_rows = records(
        graphs.connected_components(create_df(spark, "a INT, b INT", edges))
    )
    assert len({row["node"] for row in component_rows}) == len(component_rows)
    return {row["node"]: row["component"] for row in component_rows}


@pytest.mark.parametrize("seed", range(3))
def test_connected_components_of_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    labels = list(range(200))
    for a, b in edges:
        merged = {labels[a], labels[b]}
        labels = [min(merged) if label in merged else label for label in labels]
    assert get_components(spark, [*edges, (3, None)]) == {
        node: label for node, label in enumerate(labels) if node != label
    }


def test_long_path_converges_to_one_component_in_logarithmic_iterations(spark, passes):
    nodes = list(range(2000))
    random.Random(0).shuffle(nodes)
    assert get_components(spark, list(zip(nodes, nodes[1:]))) == dict.fromkeys(
        range(1, 2000), 0
    )
    assert len(passes) <= 13
    assert not any_file_exists(passes)
