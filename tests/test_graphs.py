"""Compare the graph operators with pure Python reference implementations."""

import random

import pytest

from rimeforge.operators.graphs import connected_components, resolve_chains
from rimeforge.settings import configured
from tests.support import LARGE_DATA_CONFIG, count_jobs, make_df, sort_rows, rows


def reference_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (node, min(members), len(members)) for node, members in components.items()
    )


def reference_chains(successors):
    for node in successors:
        path = [node]
        while (next_node := successors[path[-1]]) is not None and next_node not in path:
            path.append(next_node)
        if next_node is None:
            yield node, path[-1], len(path) - 1, None
        else:
            yield node, next_node, path.index(next_node), len(path) - path.index(
                next_node
            )


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONFIG])
def test_connected_components_on_path_star_and_random_edges(spark, settings):
    rng = random.Random(5)
    path = [f"path{n}" for n in rng.sample(range(200), 200)]
    edges = [*zip(path, path[1:]), *((f"spoke{n}", "hub") for n in range(200))]
    edges += [(f"n{rng.randrange(250)}", f"n{rng.randrange(250)}") for _ in range(150)]
    edges += [("alone", "alone"), ("𠀀", "ｚ"), ("ｚ", "𠀀"), ("", " ")]
    edges_df = make_df(spark, [*edges, (None, None)], "x string, y string").repartition(
        8
    )
    with configured(spark, settings):
        assert rows(connected_components(edges_df)) == reference_components(edges)


def test_path_spanning_partitions_converges_in_few_jobs(spark, as_if_large):
    path = (
        spark.range(5000)
        .selectExpr("xxhash64(id) AS a", "xxhash64(id + 1) AS b")
        .repartition(8)
    )
    sizes = []
    n_jobs = count_jobs(
        spark, lambda: sizes.extend(rows(connected_components(path), "size"))
    )
    assert sizes == [(5001,)] * 5001
    assert n_jobs < 60


def test_empty_graph_has_no_components(spark):
    assert rows(connected_components(make_df(spark, [], "a bigint, b bigint"))) == []


@pytest.mark.parametrize("shuffled", [False, True])
def test_resolves_chains_with_long_tails_cycles_and_terminal_nodes(spark, shuffled):
    rng = random.Random(6)
    node_ids = iter(rng.sample(range(-900, 900), 1800) if shuffled else range(1800))
    successors = {}
    for n_tail, n_cycle in [
        (0, 1),
        (1, 0),
        (300, 0),
        (0, 256),
        (130, 7),
        (3, 97),
        (70, 1),
        (1, 2),
    ]:
        nodes = [next(node_ids) for _ in range(n_tail + n_cycle)]
        successors.update(zip(nodes, [*nodes[1:], nodes[n_tail] if n_cycle else None]))
    for _ in range(300):
        successors[next(node_ids)] = rng.choice(list(successors))
    result = resolve_chains(
        make_df(spark, successors.items(), "node bigint, successor bigint")
    )
    assert rows(result) == sort_rows(reference_chains(successors))
