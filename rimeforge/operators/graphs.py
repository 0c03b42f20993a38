"""Connected components and successor chain resolution for graphs of any depth.

Both converge in a number of iterations logarithmic in the graph size. Each iteration is
materialized to a scratch table, which truncates the query plan and survives executor loss. Only the
latest table is retained.
"""

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    least,
    lit,
    size,
    struct,
    when,
)

from rimeforge.operators.joins import join_dimension
from rimeforge.sources.scratch import discard, materialize, materialize_measured
from rimeforge.sources.shipping import ship_library

# Joins between materializations. Three joins quadruple the path length.
_HOPS_PER_PASS = 3
# Arrow batches of edges that a task merges at a time: a million edges at the default batch size.
_BATCHES_HELD = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph from a two-column edge list.

    Returns one row per ``node``, with its component's minimum node (``least``) and ``size``.
    To include an isolated node, give it a self-loop.
    """
    members = label_components(edges)
    sizes = members.groupBy("least").agg(count("*").alias("size"))
    return join_dimension(members, sizes, "least").select("node", "least", "size")


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node (``least``) of its connected component.

    In each iteration, every task contracts its edges into stars rooted at their minimum nodes, and
    the roots are then aggregated per node. The algorithm converges when every node has one root.
    Until then, a node's roots are connected to the smallest of them, and each edge is redirected
    to its root's root. These are the small-star and large-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). A high-degree node's neighbours are never collected
    into one group: it has at most one root per batch of edges.
    """
    ship_library(edges.sparkSession)
    edges = previous = edges.toDF("node", "least").dropna()
    is_unresolved = size("centres") > 1
    while True:
        stars = edges.mapInArrow(_contract_to_stars, edges.schema.toNullable())
        node_roots = stars.groupBy("node").agg(
            F.min("least").alias("least"), collect_set("least").alias("centres")
        )
        nodes, n_unresolved = materialize_measured(
            node_roots, "stars", count_if(is_unresolved)
        )
        discard(previous)
        previous = nodes
        if not n_unresolved:
            return nodes.select("node", "least")
        nodes_to_link = array_union(
            array("node"), array_except("centres", array("least"))
        )
        # Only a root that itself has multiple roots redirects edges. AQE handles large-star skew.
        redirects = nodes.filter(is_unresolved).selectExpr(
            "node AS least", "least AS onward"
        )
        edges = (
            nodes.select(explode(nodes_to_link).alias("node"), "least")
            .join(redirects, "least", "left")
            .select("node", coalesce("onward", "least").alias("least"))
        )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum node reachable within a bounded group of edge batches."""
    for batch_group in batched(batches, _BATCHES_HELD):
        endpoints = pa.concat_arrays(
            [batch.column(i) for i in (0, 1) for batch in batch_group]
        )
        nodes = endpoints.unique().sort()
        a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        roots = nodes.take(find_min_reachable(a, b, len(nodes)))
        yield pa.record_batch({"node": nodes, "least": roots})


def find_min_reachable(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node reachable via edges ``a``-``b`` from each of ``range(n_nodes)``."""
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def resolve_chains(successors: DataFrame) -> DataFrame:
    """Resolve each node's successor chain to its terminal node.

    ``successors`` has one row per ``node``; its ``successor`` is another row's node, or null.
    Returns, per ``node``, the ``end_node`` (a sink, or the first node that lies on a cycle),
    the ``n_steps`` to reach it, and the ``cycle_length``, which is null for a sink.

    Pointer jumping runs only on nodes that have a predecessor. The remaining nodes, often the
    large majority, are resolved with one extra hop.
    """
    targets = successors.select(col("successor").alias("node")).distinct()
    inner_nodes = materialize(successors.join(targets, "node", "left_semi"), "chains")
    terminal_nodes = _find_terminal_nodes(inner_nodes)

    is_terminal = col("cycle_length").isNotNull()
    initial_paths = inner_nodes.join(terminal_nodes, "node", "left").select(
        "node",
        when(is_terminal, col("node")).otherwise(col("successor")).alias("reach"),
        (~is_terminal).cast("bigint").alias("n_steps"),
        when(col("successor").isNotNull(), col("cycle_length")).alias("cycle_length"),
        is_terminal.alias("settled"),
    )
    resolved = _run_pointer_jumping(
        materialize(initial_paths, "chains"),
        lambda next_path: {
            "n_steps": col("n_steps") + next_path["n_steps"],
            "cycle_length": next_path["cycle_length"],
            "settled": next_path["settled"],
        },
    )

    ends = resolved.select(
        col("node").alias("successor"), "reach", "n_steps", "cycle_length"
    )
    end_flags = resolved.filter(col("n_steps") == 0).select(
        "node", lit(True).alias("stops")
    )
    is_end_node = col("stops").isNotNull() | col("successor").isNull()
    return (
        join_dimension(successors, ends, "successor", "left")
        .join(end_flags, "node", "left")
        .select(
            "node",
            when(is_end_node, col("node")).otherwise(col("reach")).alias("end_node"),
            when(is_end_node, 0).otherwise(col("n_steps") + 1).alias("n_steps"),
            "cycle_length",
        )
    )


def _find_terminal_nodes(successors: DataFrame) -> DataFrame:
    """Return the nodes on cycles with their ``cycle_length``. A sink counts as a cycle of length 1.

    Each path tracks its minimum node. If two segments of a path share a minimum, that node was
    visited twice, so the path has entered a cycle. Once this holds for all paths, the segments are
    long enough that their minimum is the minimum of the whole cycle.
    """
    initial_paths = successors.select(
        "node",
        coalesce("successor", "node").alias("reach"),
        col("node").alias("least"),
        col("node").alias("least_of_last"),
    )
    cycle_paths = _run_pointer_jumping(
        initial_paths,
        lambda next_path: {
            "least": least(col("least"), next_path["least"]),
            "least_of_last": next_path["least"],
            "settled": col("least_of_last") == next_path["least"],
        },
    )
    members = cycle_paths.select(col("reach").alias("node"), "least_of_last").distinct()
    lengths = members.groupBy("least_of_last").agg(count("*").alias("cycle_length"))
    return join_dimension(members, lengths, "least_of_last").select(
        "node", "cycle_length"
    )


def _run_pointer_jumping(
    paths: DataFrame, extend_path: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Extend each ``node``-to-``reach`` path by pointer jumping until all are ``settled``.

    ``extend_path`` takes a struct of the path starting at ``reach`` and returns column updates.
    """
    next_path = col("_onward")
    updates = {**extend_path(next_path), "reach": next_path["reach"]}
    previous = paths.select("*")
    while True:
        paths_by_start = paths.select(
            col("node").alias("reach"), struct("*").alias("_onward")
        )
        for _ in range(_HOPS_PER_PASS):
            paths = join_dimension(paths, paths_by_start, "reach", "left")
            paths = paths.withColumns(updates).drop("_onward")
        paths, n_unresolved = materialize_measured(
            paths, "paths", count_if(~col("settled"))
        )
        discard(previous)
        previous = paths
        if not n_unresolved:
            return paths
