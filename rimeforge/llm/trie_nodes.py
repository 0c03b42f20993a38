"""Assign trie node IDs for a vocabulary too large to fit on one machine.

In sorted order, the words under a node are contiguous, so each word adds new nodes from the point
where it differs from the previous word. Words are range-partitioned on sampled boundaries, and each
partition assigns its own IDs. A node that spans two partitions lies on the path of the boundary
between them, so the small trie of boundaries is built first and broadcast to supply the shared IDs.

IDs are collision-free: two prefixes share an ID only if they are equal. Prefixes are never
materialized, so the work is linear in the number of characters regardless of word length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimeforge.llm.arrays import offsets_to_row_indices, ranges
from rimeforge.llm.tasks import map_batches
from rimeforge.operators.ordering import range_partition_and_sort

# Boundaries are word prefixes. Capping their length and count bounds the size of the boundary trie.
_BOUNDARY_PREFIX_LENGTH = 64
# A node ID encodes its partition above this many low bits.
_PARTITION_ID_SHIFT = 44


@dataclass(frozen=True)
class _Trie:
    """Array-backed trie of sorted words, with one position per prefix from empty to the full word.

    Positions for word ``i`` start at ``offsets[i]``. ``opener`` maps each to the first position
    with the same prefix. ``n_inherited`` counts the nodes each word shares with the previous word.
    """

    offsets: np.ndarray
    opener: np.ndarray
    n_inherited: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str]) -> "_Trie":
        codepoints = np.frombuffer(
            " ".join(["", *words]).encode("utf-32-le"), np.uint32
        )
        sizes = np.fromiter(map(len, words), int, len(words)) + 1
        offsets = np.append(0, sizes.cumsum())
        word_idx = offsets_to_row_indices(offsets)
        positions = np.arange(len(codepoints))
        depth = positions - offsets[word_idx]
        prev_size = np.append(0, sizes)[word_idx]
        differs = (depth >= prev_size) | (
            codepoints != codepoints[positions - prev_size]
        )
        n_inherited = np.minimum.reduceat(
            np.where(differs, depth, sizes[word_idx]), offsets[:-1]
        )

        by_depth = depth.argsort(kind="stable")
        is_new_node = (depth >= n_inherited[word_idx])[by_depth]
        first_positions = np.empty_like(positions)
        first_positions[by_depth] = by_depth[
            np.maximum.accumulate(positions * is_new_node)
        ]
        return cls(offsets, first_positions, n_inherited)

    def path(self, word_idx: int) -> np.ndarray:
        return self.opener[self.offsets[word_idx] : self.offsets[word_idx + 1]]


def add_trie_paths(words: DataFrame, word_col: Column, out: str) -> DataFrame:
    """Add the path of trie node IDs, root first, for each distinct value of ``word_col``.

    A path may be truncated after the last node it shares with another word.
    """
    keyed = words.withColumns(
        {"_spelling": word_col, "_head": word_col.substr(1, _BOUNDARY_PREFIX_LENGTH)}
    )
    partitioned, split_points = range_partition_and_sort(
        keyed, "_head", "_spelling", out="_part"
    )
    bounds = ["", *split_points]
    broadcast_bounds = words.sparkSession.sparkContext.broadcast(
        (bounds, _Trie.of(bounds))
    )
    columns = words.columns

    def assign_node_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, paths in _compute_partition_paths(batches, *broadcast_bounds.value):
            yield batch.select(columns).append_column(out, paths)

    return map_batches(
        partitioned.drop("_head"),
        assign_node_ids,
        f"{words.schema.toDDL()}, {out} array<bigint>",
    )


def _compute_partition_paths(
    batches: Iterator[pa.RecordBatch], bounds: list[str], boundary_trie: _Trie
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield batches with their paths, reusing node IDs from the previous word and next boundary."""
    current_partition = None
    for partition_id, batch in _split_by_partition(batches):
        if partition_id != current_partition:
            current_partition = partition_id
            next_id = (partition_id + 1) << _PARTITION_ID_SHIFT
            last_word = bounds[partition_id]
            last_path = boundary_trie.path(partition_id)
        words = batch["_spelling"].to_pylist()
        upper_bound = bounds[partition_id + 1 : partition_id + 2]
        trie = _Trie.of([last_word, *words, *upper_bound])
        node_ids = next_id + np.arange(len(trie.opener)) - len(last_path)
        node_ids[trie.path(0)] = last_path
        if upper_bound:
            node_ids[trie.path(len(words) + 1)] = boundary_trie.path(partition_id + 1)
        next_id += trie.offsets[len(words) + 1] - len(last_path)
        last_word = words[-1]
        last_path = node_ids[trie.path(len(words))]

        n_inherited = trie.n_inherited[1 : len(words) + 1]
        n_shared = np.maximum(n_inherited, np.append(n_inherited[1:], len(last_path)))
        path_nodes = node_ids[
            trie.opener[ranges(trie.offsets[1 : len(words) + 1], n_shared)]
        ]
        yield batch, pa.ListArray.from_arrays(
            np.append(0, n_shared.cumsum()), path_nodes
        )


def _split_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        partition_ids, starts = np.unique(batch["_part"], return_index=True)
        for partition_id, (start, end) in zip(
            partition_ids.tolist(), pairwise([*starts, len(batch)])
        ):
            yield partition_id, batch[start:end]
