"""Embedding deduplication by cosine similarity, using learned binary codes.

Each vector is encoded and inserted into the Hamming hash tables from ``binary_codes``. Vectors that
share a bucket are filtered by the Hamming distance of their full codes, and the remaining pairs are
reranked by the cosine similarity of the original vectors, in double precision.

A single index handles all dimensions by encoding a fixed-width *sketch*: shorter vectors are
zero-padded, and longer ones are reduced with a random-sign projection that approximately preserves
angles. The dimension is part of every bucket key, so only vectors of equal dimension are compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    col,
    concat,
    count,
    exists,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
)

from rimeforge.llm.arrays import to_list_array, to_matrix, mix_hashes, normalize_rows
from rimeforge.llm.binary_codes import fit_index
from rimeforge.llm.copies import (
    deduplicate_by_id,
    deduplicate_by_fingerprint,
    summarize_duplicate_clusters,
)
from rimeforge.llm.tasks import add_columns, map_batches, empty_dataframe
from rimeforge.llm.tiles import LINKS, compare_in_buckets
from rimeforge.sources.scratch import materialize, materialize_measured

# Approximate limits on the number of vectors and vector components in each block of a tile.
_BLOCK_VECTORS = 512
_BLOCK_COMPONENTS = 2**21
# The sketch width is the largest sampled dimension, clamped to these bounds.
_MIN_WIDTH, _MAX_WIDTH = 64, 1024
_VECTOR_BATCH_SIZE = 1024


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    recall: float = 0.999,
    n_sampled: int = 4096,
    vector: str = "embedding",
) -> DataFrame:
    """Cluster vectors whose cosine similarity is at least ``threshold``.

    If ``within`` is given, only vectors with the same value in that column can match. There are no
    false positives. The index is fitted on at most ``n_sampled`` vectors and sized to reach the
    target ``recall`` for pairs exactly at the threshold; recall is higher for more similar pairs.
    Returns one row per ``vec_id``:

    - ``n_links``: the number of other vectors it matches, including exact duplicates;
    - ``component_id``: the minimum id in its connected component;
    - ``kept``: whether it is the representative of its component.

    A vector never matches if it is null, empty or zero, has a null or non-finite component, or has
    a null in ``within``. Dimensions may vary, but only vectors of equal dimension can match. Rows
    with a null id are dropped. Rows that share an id are deduplicated, keeping the smallest
    fingerprint. Other columns are ignored, and empty input produces an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    rows = deduplicate_by_id(_fingerprint_vectors(vectors, vector, within))
    block_fraction = least(size("vector") / _BLOCK_COMPONENTS, lit(1))
    distinct = deduplicate_by_fingerprint(rows).withColumn(
        "load", greatest(block_fraction, lit(1 / _BLOCK_VECTORS))
    )
    distinct, n_vectors = materialize_measured(distinct, "originals", count("*"))
    if n_vectors > 1:
        items = distinct.drop("fingerprint", "n_rows")
        edges = _find_similarity_edges(items, n_vectors, threshold, recall, n_sampled)
    else:
        edges = empty_dataframe(vectors.sparkSession, LINKS)
    return summarize_duplicate_clusters(rows, distinct, edges).select(
        col("id").alias("vec_id"),
        "n_links",
        col("least").alias("component_id"),
        (col("id") == col("least")).alias("kept"),
    )


def _fingerprint_vectors(
    vectors: DataFrame, vector_col: str, within: str | None
) -> DataFrame:
    """Return ``id``, ``vector``, ``scope`` and a ``fingerprint`` (null for invalid vectors)."""
    scope = col(within).cast("string") if within else lit("")
    projected = vectors.select(
        col("vec_id").cast("bigint").alias("id"),
        col(vector_col).alias("vector"),
        concat(size(vector_col).cast("string"), lit(" "), scope).alias("scope"),
    )
    # Spark sorts NaN above infinity, so the min and max are enough to detect non-finite components.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    is_valid = (
        col("scope").isNotNull()
        & ~exists("vector", isnull)
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    hashes = [xxhash64(lit(seed), "scope", "vector") for seed in range(2)]
    return projected.withColumn("fingerprint", when(is_valid, array(*hashes)))


def _find_similarity_edges(
    items: DataFrame, n_vectors: int, threshold: float, recall: float, n_sampled: int
) -> DataFrame:
    """Return the similarity edges between distinct vectors, in the ``tiles.LINKS`` schema."""
    sample = _sample_sketches(items, n_sampled)
    fitted_index = fit_index(sample, n_vectors, threshold, recall)
    width = sample.shape[1]
    broadcast_index = items.sparkSession.sparkContext.broadcast(fitted_index)

    def compute_bucket_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = broadcast_index.value
        for batch in batches:
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                chunk = batch.slice(start, _VECTOR_BATCH_SIZE)
                keys = index.keys(index.bits(_compute_sketches(chunk["vector"], width)))
                yield chunk.select(["id", "scope"]).append_column(
                    "keys", to_list_array(keys)
                )

    def rerank(left_batch: pa.RecordBatch, right_batch: pa.RecordBatch) -> np.ndarray:
        index = broadcast_index.value
        scopes = (
            pa.concat_arrays([left_batch["scope"], right_batch["scope"]])
            .dictionary_encode()
            .indices
        )
        scopes_by_side = np.split(scopes.to_numpy(), [len(left_batch)])
        similarity = np.full((len(left_batch), len(right_batch)), np.nan)
        for scope in np.intersect1d(*scopes_by_side):
            rows, columns = (np.flatnonzero(side == scope) for side in scopes_by_side)
            left, right = left_batch["vector"].take(rows), right_batch["vector"].take(
                columns
            )
            is_candidate = index.are_near(
                *(index.bits(_compute_sketches(side, width)) for side in (left, right))
            )
            cosine = _cosine_similarities(left, right)
            is_match = is_candidate & (cosine >= threshold)
            similarity[np.ix_(rows, columns)] = np.where(is_match, cosine, np.nan)
        return similarity

    schema = "id bigint, scope string, keys array<bigint>"
    keyed = map_batches(
        items.select("id", "scope", "vector"), compute_bucket_keys, schema
    )
    table_keys = keyed.select("id", "scope", posexplode("keys").alias("table", "key"))
    bucket_members = table_keys.select(
        xxhash64("scope", "table", "key").alias("bucket"), "id"
    )
    return compare_in_buckets(materialize(bucket_members, "tables"), items, rerank)


def _sample_sketches(items: DataFrame, n_sampled: int) -> np.ndarray:
    """Collect a sample of sketches, computed on executors to bound its row and column counts."""

    def sketch_batch(vectors: pa.Array) -> dict:
        return {
            "sketch": to_list_array(
                _compute_sketches(vectors, _MAX_WIDTH).astype(np.float32)
            )
        }

    sampled_ids = items.select("id").orderBy(xxhash64("id")).limit(n_sampled)
    sample = items.join(broadcast(sampled_ids), "id", "left_semi")
    sample = add_columns(sample, col("vector"), "sketch array<float>", sketch_batch)
    trimmed = F.slice("sketch", 1, size("vector")).alias("sketch")
    sketches = (
        sample.select("id", trimmed).toArrow().sort_by("id")["sketch"].combine_chunks()
    )
    return _compute_sketches(
        sketches, max(sketches.value_lengths().to_numpy().max(), _MIN_WIDTH)
    )


def _compute_sketches(vectors: pa.Array, width: int) -> np.ndarray:
    dims = vectors.value_lengths().to_numpy()
    sketches = np.zeros((len(vectors), width))
    for dim in np.unique(dims).tolist():
        unit_vectors = normalize_rows(
            to_matrix(vectors.filter(dims == dim)).astype(np.float64)
        )
        if dim > width:
            signs = np.where(mix_hashes(np.arange(dim, dtype=np.uint64)) & 1, -1, 1)
            padded = np.pad(unit_vectors * signs, ((0, 0), (0, -dim % width)))
            unit_vectors = normalize_rows(
                padded.reshape(len(unit_vectors), -1, width).sum(axis=1)
            )
        sketches[dims == dim, :dim] = unit_vectors
    return sketches


def _cosine_similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return pairwise cosine similarities.

    Rows are scaled by powers of two, which prevents overflow without adding rounding error.
    """
    a, b = (to_matrix(side).astype(np.float64) for side in (left, right))
    a, b = (
        np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1]) for x in (a, b)
    )
    return a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
