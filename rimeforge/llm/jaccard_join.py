"""Near-duplicate detection by Jaccard similarity of word n-grams, using a MinHash LSH forest.

Each tree in the forest is a prefix trie of MinHash signatures (Bawa, Condie and Ganesan, "LSH
Forest: Self-Tuning Indexes for Similarity Search", 2005). A document's *path* in a tree is eight
one-byte MinHash values packed into an integer. The trie is stored as its sorted paths, so every
node is a contiguous range.

Two documents with similarity ``s`` share a prefix of length ``d`` in at least one tree with
probability ``1 - (1 - s**d) ** n_trees``. The search starts with full paths, verifies candidate
pairs exactly, and estimates its recall from the observed similarities. While recall is below the
target, either overall or for the least similar matches, it shortens the prefix and verifies only
the new candidate pairs.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    posexplode,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from rimeforge.llm.arrays import (
    to_list_array,
    to_matrix,
    offsets_to_row_indices,
    mix_hashes,
)
from rimeforge.llm.copies import (
    deduplicate_by_id,
    deduplicate_by_fingerprint,
    summarize_duplicate_clusters,
)
from rimeforge.llm.tasks import add_columns, map_batches, pieces, sanitize_text
from rimeforge.llm.tiles import compare_in_buckets, connect_in_buckets
from rimeforge.llm.words import Words
from rimeforge.operators.joins import join_dimension
from rimeforge.sources.scratch import discard, materialize, materialize_measured

TREE_DEPTH = 8

# Two paths share a prefix of ``TREE_DEPTH - i`` bytes if their XOR is below ``_BYTE_STEPS[i]``.
_BYTE_STEPS = 256 ** np.arange(TREE_DEPTH, dtype=np.uint64)

# Approximate limits on the number of documents and text bytes in each block of a tile.
_BLOCK_DOCUMENTS = 768
_BLOCK_BYTES = 2**22
_MATRIX_CELLS = 2**22


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.9999,
    n_trees: int = 32,
    text: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents whose full texts have a Jaccard similarity of at least ``threshold``.

    Texts are compared as sets of ``width``-word shingles, ignoring case and punctuation. There are
    no false positives. ``recall`` is the target fraction of matches to find, and also applies to
    the least similar ones. ``n_trees`` is increased if even a prefix of length 1 would miss that
    target. Returns one row per ``doc_id``:

    - ``n_links``: the number of other documents it matches, including exact duplicates. Counting is
      quadratic in the size of a group of distinct near-duplicates. With ``count_links=False`` this
      column is omitted and the same clusters are found at linear cost;
    - ``class_id``: the minimum id in its cluster (connected component);
    - ``kept``: whether it is the representative of its cluster;
    - ``n_rows``: the number of input rows with this id.

    A text shorter than ``width`` words is a single shingle, so it only matches the same word
    sequence. Texts that are null, empty or contain no words are all duplicates of each other. Rows
    with a null id are dropped. Rows that share an id are deduplicated, keeping the smallest
    fingerprint. Other columns are ignored, and empty input produces an empty result. Each task
    needs about 30 bytes of memory per character of its longest text.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and width > 0 and n_trees > 0):
        raise ValueError(
            "threshold and recall must be shares, width and n_trees positive"
        )
    if collision_probability(threshold, 1, n_trees) < recall:
        n_trees = math.ceil(math.log1p(-recall) / math.log1p(-threshold))
    texts = docs.select(
        col("doc_id").cast("bigint").alias("id"), sanitize_text(text).alias("text")
    )
    texts = texts.withColumn("checksum", xxhash64("text"))
    signature_fn = partial(_compute_signatures, width=width, n_trees=n_trees)
    signatures = add_columns(
        texts, col("text"), "fingerprint binary, paths array<bigint>", signature_fn
    )
    rows = deduplicate_by_id(signatures.drop("text"))
    distinct = materialize(deduplicate_by_fingerprint(rows), "originals")

    min_depth = _longest_prefix(
        lambda depth: collision_probability(threshold, depth, n_trees) >= recall
    )
    forest = _build_lsh_forest(distinct, min_depth)
    candidates = _select_candidates(texts, distinct.join(forest, "id", "left_semi"))
    edge_dfs, depth, prev_depth = [], TREE_DEPTH, TREE_DEPTH + 1
    while depth < prev_depth:
        bucket_key = xxhash64(
            "tree", shiftrightunsigned("path", 8 * (TREE_DEPTH - depth))
        )
        bucket_members = forest.filter(col("matched") >= depth).select(
            bucket_key.alias("bucket"), "id"
        )
        verify = partial(
            _verify_candidates,
            threshold=threshold,
            width=width,
            depths=(depth, prev_depth),
        )
        if count_links:
            edge_dfs.append(compare_in_buckets(bucket_members, candidates, verify))
        else:
            verify_any_depth = partial(verify, depths=(0, TREE_DEPTH + 1))
            edge_dfs.append(
                connect_in_buckets(bucket_members, candidates, verify, verify_any_depth)
            )
        edges = reduce(DataFrame.union, edge_dfs)
        target_depth = _prefix_for_recall(edges, depth, threshold, recall, n_trees)
        prev_depth, depth = depth, max(target_depth, min_depth)
    discard(candidates)
    discard(forest)

    return summarize_duplicate_clusters(rows, distinct, edges).select(
        col("id").alias("doc_id"),
        col("least").alias("class_id"),
        *(["n_links"] if count_links else []),
        (col("id") == col("least")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Deduplicate ``docs``, keeping one unmodified row per ``jaccard_join`` cluster.

    The row with the minimum id represents each cluster. Rows with a null id are always kept.
    """
    clusters = jaccard_join(docs, text=text, count_links=False, **options)
    clusters = clusters.filter("NOT kept OR n_rows > 1")
    duplicates, n_duplicate_ids = materialize_measured(
        clusters.select("doc_id", "kept"), "duplicates", count_if("kept")
    )
    packed = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    deduplicated = join_dimension(packed, duplicates, "doc_id", "left_anti")
    if n_duplicate_ids:
        duplicate_id_rows = join_dimension(
            packed, duplicates.filter("kept"), "doc_id", "left_semi"
        )
        first_row = min_by("row", to_json("row")).alias("row")
        deduplicated = deduplicated.union(
            duplicate_id_rows.groupBy("doc_id").agg(first_row)
        )
    return deduplicated.select("row.*")


def collision_probability(similarity, depth: int, n_trees: int):
    """Return the probability that two documents share a prefix of length ``depth`` in any tree."""
    return 1 - (1 - similarity**depth) ** n_trees


def _longest_prefix(predicate) -> int:
    return next(filter(predicate, range(TREE_DEPTH, 1, -1)), 1)


def _prefix_for_recall(
    edges: DataFrame, depth: int, threshold: float, recall: float, n_trees: int
) -> int:
    """Estimate the longest prefix that reaches ``recall``, given the edges found at ``depth``.

    Each observed edge is weighted by the inverse of its collision probability. To keep the estimate
    conservative, all of a document's edges are assigned its lowest similarity, and one extra edge
    is assumed exactly at the threshold.

    A single large cluster of very similar documents has enough edges to meet any overall target by
    itself, so the target must also hold at the lowest observed similarity.
    """
    histogram = (
        edges.groupBy(floor(col("weakest") * 1000) / 1000).sum("n_partners").collect()
    )
    similarity, n_observed = np.array([(threshold, 1), *histogram], float).T
    similarity = np.maximum(similarity, threshold)
    n_estimated = n_observed / np.maximum(
        collision_probability(similarity, depth, n_trees), 1e-12
    )

    def expected_recall(prefix_length: int) -> float:
        probabilities = collision_probability(similarity, prefix_length, n_trees)
        return probabilities[1:].min(
            initial=np.average(probabilities, weights=n_estimated)
        )

    return _longest_prefix(
        lambda prefix_length: expected_recall(prefix_length) >= recall
    )


def _build_lsh_forest(distinct: DataFrame, min_depth: int) -> DataFrame:
    """Materialize the leaves (``tree``, ``path``, ``id``) with ``matched >= min_depth``.

    ``matched`` is an upper bound on the length of a leaf's longest common prefix with another leaf.
    The tries are range-partitioned, which splits even a skewed node with a third of all documents.
    """
    sort_keys = ("tree", "path", "id")
    leaves = distinct.select(posexplode("paths").alias("tree", "path"), "id")
    tries = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            # A leaf shares its longest prefix with an adjacent leaf. At batch boundaries that
            # leaf is unavailable, so assume a full match.
            paths = batch["path"].to_numpy().view(np.uint64)
            prefix_lengths = np.pad(
                _common_prefix_length(paths[1:] ^ paths[:-1]),
                1,
                constant_values=TREE_DEPTH,
            )
            match_depth = np.maximum(prefix_lengths[1:], prefix_lengths[:-1])
            yield batch.append_column("matched", pa.array(match_depth)).filter(
                match_depth >= min_depth
            )

    schema = "tree int, path bigint, id bigint, matched bigint"
    return materialize(map_batches(tries, prune, schema), "forest")


def _common_prefix_length(path_xor: np.ndarray) -> np.ndarray:
    return TREE_DEPTH - _BYTE_STEPS.searchsorted(path_xor, "right")


def _select_candidates(texts: DataFrame, matched_docs: DataFrame) -> DataFrame:
    """Join candidate documents to their texts and materialize them for tiled comparison."""
    signatures, n_duplicate_ids = materialize_measured(
        matched_docs.drop("fingerprint"), "matching", count_if(col("n_rows") > 1)
    )
    joined = join_dimension(texts, signatures, ["id", "checksum"])
    load = greatest(lit(1 / _BLOCK_DOCUMENTS), octet_length("text") / _BLOCK_BYTES)
    candidates = joined.select(
        "id", "copies", least(load, lit(1)).alias("load"), "paths", "text"
    )
    return materialize(
        candidates.dropDuplicates(["id"]) if n_duplicate_ids else candidates,
        "candidates",
    )


def _compute_signatures(texts: pa.Array, width: int, n_trees: int) -> dict:
    """Compute each text's shingle-set fingerprint and its MinHash path in each tree."""
    sets = _shingle_sets(texts, width)
    hashes = np.concatenate(sets).astype(np.uint32) | 1
    starts = np.cumsum([0, *map(len, sets[:-1])])
    multipliers = (
        mix_hashes(np.arange(1, n_trees * TREE_DEPTH + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    minhashes = np.column_stack(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )
    path_bytes = mix_hashes(minhashes.astype(np.uint64)).astype(np.uint8)
    return {
        "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "paths": to_list_array(path_bytes.view(np.int64)),
    }


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    sets = []
    for chunk in pieces(texts):
        hashes, offsets = Words.of(chunk.to_pylist()).shingles(width)
        for doc_hashes in np.split(hashes, offsets[1:-1]):
            doc_hashes.sort()
            sets.append(doc_hashes[np.append(True, doc_hashes[1:] != doc_hashes[:-1])])
    return sets


def _verify_candidates(
    hosts: pa.RecordBatch,
    guests: pa.RecordBatch,
    threshold: float,
    width: int,
    depths: tuple,
) -> np.ndarray:
    """Return the exact Jaccard similarity matrix between two batches.

    An entry is NaN if it is below ``threshold`` or if the length of the pair's longest common
    prefix is outside the half-open range ``depths``.
    """
    right_paths = to_matrix(guests["paths"]).view(np.uint64)
    left_paths = to_matrix(hosts["paths"]).view(np.uint64)
    match_depth = _common_prefix_length(
        np.array([(right_paths ^ paths).min(axis=1) for paths in left_paths])
    )
    is_candidate = (depths[0] <= match_depth) & (match_depth < depths[1])

    similarity = np.zeros(is_candidate.shape)
    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    if len(rows):
        left = _shingle_sets(hosts["text"].take(rows), width)
        right = (
            left
            if guests is hosts
            else _shingle_sets(guests["text"].take(columns), width)
        )
        intersection_sizes = _intersection_sizes(left, right)
        union_sizes = (
            np.add.outer(list(map(len, left)), list(map(len, right)))
            - intersection_sizes
        )
        similarity[np.ix_(rows, columns)] = intersection_sizes / union_sizes
    return np.where(is_candidate & (similarity >= threshold), similarity, np.nan)


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying indicator matrices of shared shingles."""
    sets = left if right is left else [*left, *right]
    set_index = offsets_to_row_indices(np.cumsum([0, *map(len, sets)]))
    hashes = np.concatenate(sets)
    order = hashes.argsort()
    is_duplicate = np.append(False, np.diff(hashes[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_index = set_index[order[is_shared]]
    column = (~is_duplicate[is_shared]).cumsum() - 1

    sizes = np.zeros((len(left), len(right)))
    chunk_width = max(_MATRIX_CELLS // len(sets), 1)
    for offset in range(0, column.max(initial=-1) + 1, chunk_width):
        start, end = column.searchsorted([offset, offset + chunk_width])
        indicator = np.zeros((len(sets), column[end - 1] - offset + 1), np.float32)
        indicator[set_index[start:end], column[start:end] - offset] = 1
        sizes += indicator[: len(left)] @ indicator[-len(right) :].T
    if right is left:
        np.fill_diagonal(sizes, list(map(len, left)))
    return sizes
