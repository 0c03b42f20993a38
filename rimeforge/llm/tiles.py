"""Compare items that share a bucket without materializing candidate pairs.

An index assigns each item to many buckets. Replicating it to all of them would multiply the data,
and a self-join on the bucket would be quadratic. Instead, each item gets one *primary bucket*
(``home``), keyed by the minimum hash among the items it shares a bucket with, so near-duplicates
are mostly colocated. A primary bucket that is too large for one task is split into *blocks*.

A *tile* compares the items of one block, its build side, with each other or with a probe side
(``is_guest``). When two primary buckets overlap in an index bucket, items of the later one are sent
to the earlier one, but only those in the overlap. Each pair that shares a bucket is thus compared
exactly once, and most items are shuffled once. A tile probed by many small primary buckets is
salted into *lanes*, each with the full build side and one block of the probe side.

A tile returns one row per matched item, with its edge count and a pointer that preserves
connectivity. Counting the edges among ``n`` distinct near-duplicates always takes ``n * n``
comparisons, but here they run as matrix products, spread evenly over bounded-size tiles. If only
the connected components are needed, ``connect_in_buckets`` avoids that cost.
"""

import math
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from rimeforge.llm.tasks import map_batches
from rimeforge.operators.graphs import label_components, find_min_reachable
from rimeforge.operators.joins import join_dimension
from rimeforge.settings import get_shuffle_partitions
from rimeforge.sources.scratch import discard, materialize, materialize_measured

# Maps two batches of items to a pairwise similarity matrix, with NaN for pairs that have no edge.
SimilarityFunction = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]

LINKS = "id bigint, n_links bigint, n_partners bigint, weakest double, least bigint"

_TILE = ["host_home", "host_block", "guest_home", "guest_block"]
_LANE = [*_TILE, "lane"]
_GUESTS_AT_A_TIME = 1024
_BLOCKS_PER_TASK = 32
_N_ENVOYS = 32


def compare_in_buckets(
    members: DataFrame, items: DataFrame, similarity_fn: SimilarityFunction
) -> DataFrame:
    """Compare all pairs that share a bucket, and possibly others. No pair is compared twice.

    ``members`` has ``bucket`` and ``id`` columns. ``items`` is a materialized table with one row per
    ``id``, the number of ``copies`` it represents, its ``load`` as a fraction of block capacity,
    and the columns that ``similarity_fn`` reads.

    The result has the ``LINKS`` schema, with one row per item and tile in which it has edges:
    ``n_partners`` counts the matched items and ``n_links`` their copies, ``weakest`` is the minimum
    similarity, and ``least`` is the minimum id reachable through the tile's edges.
    """
    shared = _filter_shared_buckets(members)
    primary_buckets = _add_primary_bucket_metadata(
        _assign_primary_buckets(shared, items)
    )
    return _compare_tiles(
        _assign_tiles(_find_neighbour_buckets(shared, primary_buckets)),
        items,
        similarity_fn,
    )


def connect_in_buckets(
    members: DataFrame,
    items: DataFrame,
    similarity_fn: SimilarityFunction,
    connectivity_fn: SimilarityFunction,
) -> DataFrame:
    """Return enough edges of ``compare_in_buckets`` to produce the same connected components.

    Items in a split primary bucket are first compared with a few representatives using
    ``connectivity_fn``. Any resulting component larger than a block becomes its own primary bucket,
    marked ``is_settled``, and needs no internal comparisons. The cost of a group of near-duplicates
    is therefore linear rather than quadratic. All other pairs are compared as usual.
    """
    shared = _filter_shared_buckets(members)
    assignments = _assign_primary_buckets(shared, items)
    primary_buckets = _add_primary_bucket_metadata(assignments)
    split_buckets = primary_buckets.filter("home.n_blocks > 1")
    if split_buckets.isEmpty():
        return _compare_tiles(
            _assign_tiles(_find_neighbour_buckets(shared, primary_buckets)),
            items,
            similarity_fn,
        )
    star_edges = _compare_tiles(
        _assign_representative_tiles(shared, split_buckets), items, connectivity_fn
    )

    components = label_components(star_edges.select("id", "least")).toDF("id", "least")
    components = materialize(assignments.join(components, "id"), "classes")
    oversized = (
        components.groupBy("least").agg(F.sum("load").alias("load")).filter("load > 1")
    )
    connected = join_dimension(
        components, oversized.select("least"), "least", "left_semi", ["id"]
    )
    bucket_key = coalesce(
        when(col("is_settled"), xxhash64("least", lit("class"))), "name"
    )
    assignments = (
        assignments.join(connected.select("id", "least"), "id", "left")
        .withColumn("is_settled", isnotnull("least"))
        .withColumn("name", bucket_key)
    )
    primary_buckets = _add_primary_bucket_metadata(materialize(assignments, "homes"))
    return star_edges.union(
        _compare_tiles(
            _assign_tiles(_find_neighbour_buckets(shared, primary_buckets)),
            items,
            similarity_fn,
        )
    )


def _compare_tiles(
    assignments: DataFrame, items: DataFrame, similarity_fn: SimilarityFunction
) -> DataFrame:
    """Shuffle items to their tiles, scaling the task count with load, and materialize the edges."""
    assignments, load = _assign_lanes(assignments)
    n_tasks = max(
        get_shuffle_partitions(items.sparkSession),
        math.ceil((load or 0) / _BLOCKS_PER_TASK),
    )
    tiled = (
        items.drop("load")
        .join(assignments.drop("load"), "id")
        .repartition(n_tasks, *_LANE)
        .sortWithinPartitions(*_LANE, "is_guest", "id")
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(_compute_tile_edges(batches, similarity_fn), 256):
            yield pa.record_batch(
                {
                    name: np.concatenate([result[name] for result in results])
                    for name in results[0]
                }
            )

    edges = materialize(map_batches(tiled, compare_partition, LINKS), "links")
    discard(assignments)
    return edges


def _assign_lanes(assignments: DataFrame) -> tuple[DataFrame, float | None]:
    """Return the tile assignments, materialized with a ``lane`` salt, and their total load.

    A tile's build side is replicated to every lane, but compared with itself only in the first.
    """
    assignments, load = materialize_measured(
        assignments.withColumn("lane", lit(0)), "seats", F.sum("load")
    )
    # Rounding avoids splitting a probe block that hash partitioning left slightly oversized.
    lane_counts = (
        assignments.filter("is_guest")
        .groupBy(*_TILE)
        .agg(expr("int(round(sum(load))) AS n_lanes"))
    )
    skewed_tiles, n_skewed = materialize_measured(
        lane_counts.filter("n_lanes > 1"), "crowds", count("*")
    )
    if n_skewed:
        n_lanes = coalesce("n_lanes", lit(1))
        salt = pmod(xxhash64("id", lit("lane")), n_lanes).cast("int")
        lanes = when(col("is_guest"), array(salt)).otherwise(
            sequence(lit(0), n_lanes - 1)
        )
        salted = join_dimension(assignments, skewed_tiles, _TILE, "left", ["id"])
        salted = salted.withColumn("lane", explode(lanes)).drop("n_lanes")
        salted = salted.withColumn("meets_hosts", expr("meets_hosts AND lane = 0"))
        salted, load = materialize_measured(salted, "seats", F.sum("load"))
        discard(assignments)
        assignments = salted
    discard(skewed_tiles)
    return assignments, load


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-item buckets, adding each bucket's minimum id hash as ``home``."""
    bucket_stats = members.groupBy("bucket").agg(
        F.min(xxhash64("id")).alias("home"), count("*").alias("size")
    )
    shared_buckets = materialize(
        bucket_stats.filter("size > 1").drop("size"), "buckets"
    )
    return materialize(
        join_dimension(members, shared_buckets, "bucket", spread_by=["id"]), "members"
    )


def _assign_primary_buckets(shared: DataFrame, items: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``load`` and its primary bucket key, ``name``."""
    assignments = shared.groupBy("id").agg(
        F.min("home").alias("name"), lit(False).alias("is_settled")
    )
    return materialize(assignments.join(items.select("id", "load"), "id"), "homes")


def _add_primary_bucket_metadata(assignments: DataFrame) -> DataFrame:
    """Return each ``id`` with a ``home`` struct of ``name``, ``n_blocks`` and ``is_settled``."""
    block_counts = assignments.groupBy("name").agg(
        ceil(F.sum("load")).alias("n_blocks")
    )
    block_counts = materialize(block_counts.filter("n_blocks > 1"), "split-homes")
    joined = join_dimension(assignments, block_counts, "name", "left", ["id"])
    metadata = struct(
        "name", coalesce("n_blocks", lit(1)).alias("n_blocks"), "is_settled"
    )
    return materialize(joined.select("id", "load", metadata.alias("home")), "homes")


def _find_neighbour_buckets(shared: DataFrame, primary_buckets: DataFrame) -> DataFrame:
    """Pair each item with each ``neighbour``: any primary bucket in its buckets, or its own."""
    members = shared.select("bucket", "id").join(
        primary_buckets.select("id", "home"), "id"
    )
    neighbours = materialize(
        members.selectExpr("bucket", "home AS neighbour").distinct(), "borders"
    )
    boundary_buckets = (
        neighbours.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    overlaps = materialize(
        join_dimension(neighbours, boundary_buckets, "bucket", "left_semi"), "borders"
    )
    boundary_items = join_dimension(
        shared.select("bucket", "id"), overlaps, "bucket", spread_by=["id"]
    )
    joined = primary_buckets.join(
        boundary_items.select("id", "neighbour").distinct(), "id", "left"
    )
    return joined.withColumn("neighbour", coalesce("neighbour", "home"))


def _assign_tiles(neighbours: DataFrame) -> DataFrame:
    """Return one row per item and tile it is assigned to.

    A single-block primary bucket is small, so its items probe the build side's own tile. Each block
    of a split primary bucket gets a separate tile per block it probes, with the build side
    replicated. Split buckets sort first, so a small neighbour is sent to their blocks rather than
    all their blocks to the neighbour.
    """

    def make_block_key(bucket_col: str, block_index: Column) -> Column:
        is_single_block = (col(f"{bucket_col}.n_blocks") == 1).alias("is_whole")
        return struct(
            is_single_block,
            f"{bucket_col}.name",
            block_index.alias("number"),
            f"{bucket_col}.is_settled",
        )

    own_block = make_block_key("home", _block_index())
    other_block = make_block_key("neighbour", col("number"))
    build_block = least(own_block, other_block)
    probe_block = greatest(own_block, other_block)
    probe_key = when(probe_block["is_whole"], build_block).otherwise(probe_block)
    tile_key = [
        side[field] for side in (build_block, probe_key) for field in ("name", "number")
    ]
    already_connected = col("home.is_settled") & (col("home") == col("neighbour"))
    block_indices = when(already_connected, array(_block_index())).otherwise(
        _all_block_indices("neighbour")
    )
    return (
        neighbours.withColumn("number", explode(block_indices))
        .filter((own_block >= other_block) | ~other_block["is_whole"])
        .select(
            "id",
            "load",
            *_tile_assignment_columns(
                tile_key,
                own_block > other_block,
                (own_block == other_block) & ~own_block["is_settled"],
            ),
        )
    )


def _assign_representative_tiles(
    shared: DataFrame, split_buckets: DataFrame
) -> DataFrame:
    """Pair a few representatives per split bucket with its blocks and neighbouring representatives."""
    window = Window.partitionBy("home.name").orderBy(xxhash64("id", lit("envoy")))
    # Spark applies the row limit per primary bucket within each task before the shuffle.
    candidates = split_buckets.withColumn("turn", row_number().over(window)).filter(
        col("turn") <= _N_ENVOYS
    )
    candidates = candidates.withColumn(
        "ahead", F.sum("load").over(window) - col("load")
    )
    representatives = materialize(
        candidates.filter("ahead < 1").select(*split_buckets.columns), "envoys"
    )
    cross_bucket = (
        _find_neighbour_buckets(shared, split_buckets)
        .filter("home != neighbour")
        .join(representatives, "id", "left_semi")
    )

    def assign_to_tile(
        df: DataFrame, bucket_col: str, block_index: Column, is_guest: bool
    ) -> DataFrame:
        tile_key = [col(f"{bucket_col}.name"), block_index.cast("bigint")] * 2
        return df.select(
            "id", "load", *_tile_assignment_columns(tile_key, lit(is_guest), lit(False))
        )

    build_side = representatives.withColumn(
        "number", explode(_all_block_indices("home"))
    )
    return (
        assign_to_tile(build_side, "home", col("number"), is_guest=False)
        .union(assign_to_tile(split_buckets, "home", _block_index(), is_guest=True))
        .union(assign_to_tile(cross_bucket, "neighbour", lit(0), is_guest=True))
    )


def _block_index() -> Column:
    return pmod(F.hash("id"), col("home.n_blocks"))


def _all_block_indices(bucket_col: str) -> Column:
    return sequence(lit(0), col(f"{bucket_col}.n_blocks") - 1)


def _tile_assignment_columns(
    tile_key: list[Column], is_guest: Column, self_compare: Column
) -> list[Column]:
    names = [*_TILE, "is_guest", "meets_hosts"]
    return [
        column.alias(name)
        for column, name in zip([*tile_key, is_guest, self_compare], names)
    ]


def _compute_tile_edges(
    batches: Iterator[pa.RecordBatch], similarity_fn: SimilarityFunction
) -> Iterator[dict]:
    """Buffer each lane's build side, which sorts first, and stream its probe side against it.

    Blocks are hash-partitioned, so a primary bucket with a few large items may have an empty block.
    Probe rows for that block are skipped.
    """
    build_lane = None
    for (*lane, is_guest), parts in groupby(
        _split_by_lane_and_side(batches), itemgetter(0)
    ):
        if not is_guest:
            build_lane = lane
            build = pa.concat_batches([rows for _, rows in parts])
            if len(build) > 1 and build["meets_hosts"][0].as_py():
                self_similarity = similarity_fn(build, build)
                self_similarity[np.tri(len(build), dtype=bool)] = np.nan
                yield _summarize_edges(build, build, self_similarity)
        elif lane == build_lane:
            for _, rows in parts:
                for start in range(0, len(rows), _GUESTS_AT_A_TIME):
                    probe = rows.slice(start, _GUESTS_AT_A_TIME)
                    yield _summarize_edges(build, probe, similarity_fn(build, probe))


def _split_by_lane_and_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, pa.RecordBatch]]:
    for batch in filter(len, batches):
        keys = np.column_stack([batch[name] for name in (*_LANE, "is_guest")])
        starts = [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield keys[start].tolist(), batch[start:end]


def _summarize_edges(
    build: pa.RecordBatch, probe: pa.RecordBatch, similarity: np.ndarray
) -> dict:
    """Aggregate a similarity matrix into the per-item columns of ``LINKS``."""
    build_idx, probe_idx = np.nonzero(~np.isnan(similarity))
    ids, vertex_idx = np.unique(
        np.append(build["id"], probe["id"]), return_inverse=True
    )
    src = vertex_idx[build_idx]
    dst = vertex_idx[len(build) + probe_idx]
    endpoints = np.append(src, dst)
    copies = np.append(
        probe["copies"].to_numpy()[probe_idx], build["copies"].to_numpy()[build_idx]
    )
    min_similarity = np.full(len(ids), np.inf)
    np.minimum.at(
        min_similarity, endpoints, np.tile(similarity[build_idx, probe_idx], 2)
    )
    degrees = np.bincount(endpoints, minlength=len(ids))
    columns = {
        "id": ids,
        "n_links": np.bincount(endpoints, copies, len(ids)).astype(np.int64),
        "n_partners": degrees,
        "weakest": min_similarity,
        "least": ids[find_min_reachable(src, dst, len(ids))],
    }
    return {name: column[degrees > 0] for name, column in columns.items()}
