"""Exact BM25 ranking of all documents for many query items, using dense matrix multiplication.

Let N be the number of documents with at least one term, L their total length in terms, and n the
length of one document. A score is the sum of ``weight * impact`` over the item's distinct terms.
Both factors are integers::

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    impact = 10**9 * tf // (1000 * tf + k1_tenths * (100 - b_percent + b_percent * n * N // L))

A single scan of the texts materializes the frequencies of the query terms in each document. Each
task then multiplies an *item tile* (the weights of a few items, restricted to their terms) by a
*document tile* (the impacts of those terms in a batch of documents), using float64 BLAS. The number
of terms per tile is capped so that no partial sum can reach 2**53, which keeps the result exact
regardless of summation order. Long items span several tiles, which are summed as integers.

Only each task's top-k documents are shuffled, never texts or postings, so frequent terms and large
groups of duplicates do not cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from rimeforge.llm.arrays import offsets_to_row_indices, ranges
from rimeforge.llm.blocks import split_into_blocks
from rimeforge.llm.tasks import add_columns, map_batches, empty_dataframe, sanitize_text
from rimeforge.llm.terms import Terms
from rimeforge.sources.scratch import discard, materialize, materialize_measured

_HITS = "item_id bigint, doc_id bigint, score bigint"

_MAX_IMPACT = 10**6
_EXACT_BELOW = 2**53

# Items share few terms, so larger item tiles would be increasingly sparse. A document tile uses at
# most 16 MB.
_TILE_ITEMS = 32
_TILE_TERMS = 4096
_TILE_DOCUMENTS = 512
# Maximum number of top-k entries (64 MB) per task, which limits how many items a task handles.
_TASK_RANKS = 2**22


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if not (0 <= self.k1_tenths <= 1000 and 0 <= self.b_percent <= 100):
            raise ValueError(
                "k1_tenths must be from 0 to 1000, and b_percent from 0 to 100"
            )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    model: Bm25 = Bm25(),
    block_bytes: int = 2**22,
    text: str = "text",
) -> DataFrame:
    """Return the top ``k`` documents for each query item (``item_id``, ``text``).

    The output columns are ``item_id``, ``rank``, ``doc_id`` and ``score``. Full texts are tokenized
    as in ``terms``. Only positive scores are returned, with ties broken by ascending ``doc_id``.

    Items are broadcast in blocks of about ``block_bytes``. The texts are scanned once per block,
    and only the rankings are retained between blocks. Each task needs memory of about ten times the
    size of its longest text. If a block has too many items for one task to hold ``k`` results each,
    they are split across additional tasks, which read only the materialized term counts.

    Null and empty texts have no terms, so they are excluded from all statistics and never match.
    Rows with a null id are dropped from both inputs. ``docs`` is not deduplicated, so repeated rows
    are counted and returned separately. Items that share an id are deduplicated, keeping the
    lexicographically smallest text. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    if not 1 <= k <= _TASK_RANKS:
        raise ValueError(f"k must be from 1 to {_TASK_RANKS}, not {k}")
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text(text).alias("text"))
    texts = texts.dropna(subset="doc_id")
    queries = items.groupBy(col("item_id").cast("bigint").alias("item_id"))
    queries = queries.agg(F.min(sanitize_text("text")).alias("text")).dropna()
    results = [
        _search_block(texts, block, k, model)
        for block in split_into_blocks(queries, block_bytes)
    ]
    return reduce(
        DataFrame.union,
        results or [_select_top_k(empty_dataframe(docs.sparkSession, _HITS), k)],
    )


@dataclass(frozen=True)
class _ItemTile:
    """A ``weights`` matrix with one row per item and one column per term used by those items."""

    item_ids: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class _Postings:
    """The (``term``, ``document``, ``impact``) postings of a document tile, sorted by term."""

    doc_ids: np.ndarray
    term: np.ndarray
    document: np.ndarray
    impact: np.ndarray

    def dense(self, terms: np.ndarray) -> np.ndarray:
        """Return a dense term-by-document impact matrix for ``terms``."""
        start, end = (self.term.searchsorted(terms, side) for side in ("left", "right"))
        indices = ranges(start, end - start)
        tile = np.zeros((len(terms), len(self.doc_ids)))
        tile[np.repeat(np.arange(len(terms)), end - start), self.document[indices]] = (
            self.impact[indices]
        )
        return tile


@dataclass(frozen=True)
class _Bm25Scorer:
    """The item tiles and corpus statistics that a task needs to score one block of items."""

    tiles: list[_ItemTile]
    terms_at_a_time: int
    n_documents: int
    n_terms: int
    model: Bm25

    def postings(self, term_counts: pa.RecordBatch) -> _Postings:
        k1, b = self.model.k1_tenths, self.model.b_percent
        # Use Python ints: on a large corpus this product overflows int64, though the quotient fits.
        scaled_lengths = term_counts["n_terms"].to_numpy().astype(object) * (
            b * self.n_documents
        )
        length_norm = k1 * (100 - b + (scaled_lengths // self.n_terms).astype(np.int64))
        term_ids = term_counts["terms"].flatten().to_numpy()
        order = term_ids.argsort()
        doc_index = offsets_to_row_indices(term_counts["terms"].offsets.to_numpy())[
            order
        ]
        tf = term_counts["frequencies"].flatten().to_numpy()[order].astype(np.int64)
        impact = 1000 * _MAX_IMPACT * tf // (1000 * tf + length_norm[doc_index])
        return _Postings(
            term_counts["doc_id"].to_numpy(), term_ids[order], doc_index, impact
        )

    def scores(self, tile: _ItemTile, postings: _Postings) -> np.ndarray:
        scores = np.zeros((len(tile.item_ids), len(postings.doc_ids)), np.int64)
        for start in range(0, len(tile.terms), self.terms_at_a_time):
            term_slice = slice(start, start + self.terms_at_a_time)
            weights = tile.weights[:, term_slice].astype(np.float64)
            scores += (weights @ postings.dense(tile.terms[term_slice])).astype(
                np.int64
            )
        return scores


class _TopKDocuments:
    """The running top ``k`` documents for each item in a tile. A score of 0 marks an empty slot."""

    def __init__(self, n_items: int, k: int) -> None:
        self.scores, self.doc_ids = np.zeros((2, n_items, k), np.int64)

    def admit(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge a tile into the running top-k, considering all ties for its ``k``-th best score."""
        n_items, k = self.scores.shape
        kth_score = self.scores[:, -1:]
        kth_id = self.doc_ids[:, -1:]
        is_candidate = (scores > kth_score) | (scores == kth_score) & (
            doc_ids < kth_id
        ) & (scores > 0)
        if np.count_nonzero(is_candidate) > self.scores.size:
            is_candidate &= scores >= np.partition(scores, -k)[:, -k, None]
        item_index, doc_index = np.nonzero(is_candidate)
        if len(item_index):
            all_scores = np.append(self.scores, scores[item_index, doc_index])
            all_ids = np.append(self.doc_ids, doc_ids[doc_index])
            item_index = np.append(np.repeat(np.arange(n_items), k), item_index)
            order = np.lexsort((all_ids, -all_scores, item_index))
            top_k = order[
                item_index[order].searchsorted(np.arange(n_items))[:, None]
                + np.arange(k)
            ]
            self.scores, self.doc_ids = all_scores[top_k], all_ids[top_k]


def terms_at_a_time(max_weight: int) -> int:
    """Return how many terms one float64 matrix product can sum exactly, up to ``_TILE_TERMS``."""
    return min(_TILE_TERMS, (_EXACT_BELOW - 1) // (max(max_weight, 1) * _MAX_IMPACT))


def _search_block(texts: DataFrame, block: DataFrame, k: int, model: Bm25) -> DataFrame:
    """Compute and materialize the top ``k`` documents for a size-bounded block of items."""
    items = block.toArrow()
    terms = Terms.of(items["text"].combine_chunks())
    vocabulary = terms.spellings.unique()
    term_counts, (n_documents, n_terms) = _count_terms(texts, vocabulary)
    weights = _idf_weights(term_counts, len(vocabulary), n_documents)
    items_per_tile = min(_TILE_ITEMS, _TASK_RANKS // k)
    tiles = list(
        _build_item_tiles(
            items["item_id"].to_numpy(), terms, vocabulary, weights, items_per_tile
        )
    )
    max_exact_terms = terms_at_a_time(int(weights.max(initial=0)))
    scorer = _Bm25Scorer(tiles, max_exact_terms, n_documents, n_terms, model)
    broadcast_scorer = texts.sparkSession.sparkContext.broadcast(scorer)

    matched_docs = term_counts.filter(size("terms") > 0)
    tiles_per_task = _TASK_RANKS // (items_per_tile * k)
    tile_slices = (
        slice(start, start + tiles_per_task)
        for start in range(0, len(tiles), tiles_per_task)
    )
    tasks = (
        partial(_top_k_per_partition, shared=broadcast_scorer, share=tile_slice, k=k)
        for tile_slice in tile_slices
    )
    hits = reduce(
        DataFrame.union, (map_batches(matched_docs, task, _HITS) for task in tasks)
    )
    # Use a salted two-stage top-k so that no single task receives all of an item's hits.
    n_salts = math.isqrt(term_counts.rdd.getNumPartitions()) + 1
    salt = pmod(xxhash64("doc_id"), lit(n_salts))
    ranks = materialize(_select_top_k(_select_top_k(hits, k, salt), k), "ranks")
    discard(term_counts)
    broadcast_scorer.destroy()
    return ranks


def _term_frequencies(terms: Terms, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
    """Return text indices, term ids and counts for in-vocabulary terms, sorted by text and term."""
    term_ids = terms.numbers_in(vocabulary)
    pairs = (offsets_to_row_indices(terms.offsets) << 32 | term_ids)[term_ids >= 0]
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts


def _count_terms(
    texts: DataFrame, vocabulary: pa.Array
) -> tuple[DataFrame, tuple[int, int]]:
    """Materialize each document's length and vocabulary term counts. Also return N and L."""
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_chunk(chunk: pa.Array) -> dict:
        terms = Terms.of(chunk)
        doc_index, term_ids, frequencies = _term_frequencies(
            terms, broadcast_vocabulary.value
        )
        offsets = doc_index.searchsorted(np.arange(len(chunk) + 1))
        return {
            "n_terms": terms.counts,
            "terms": pa.ListArray.from_arrays(offsets, term_ids),
            "frequencies": pa.ListArray.from_arrays(
                offsets, frequencies.astype(np.int32)
            ),
        }

    schema = "n_terms bigint, terms array<int>, frequencies array<int>"
    # The vocabulary is rehashed for every chunk, so make chunks at least as large to amortize that.
    term_counts = add_columns(
        texts, col("text"), schema, count_chunk, min_piece_bytes=vocabulary.nbytes
    )
    totals = struct(count_if(col("n_terms") > 0), F.sum("n_terms"))
    result = materialize_measured(term_counts.drop("text"), "term-counts", totals)
    broadcast_vocabulary.destroy()
    return result


def _idf_weights(
    term_counts: DataFrame, vocabulary_size: int, n_documents: int
) -> np.ndarray:
    docs_per_term = (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freq = np.zeros(vocabulary_size)
    doc_freq[docs_per_term["term"].to_numpy()] = docs_per_term["count"].to_numpy()
    return np.floor(1000 * np.log((2 * n_documents + 2) / (2 * doc_freq + 1))).astype(
        np.uint16
    )


def _build_item_tiles(
    item_ids: np.ndarray,
    terms: Terms,
    vocabulary: pa.Array,
    weights: np.ndarray,
    items_per_tile: int,
) -> Iterator[_ItemTile]:
    item_index, term_ids, _ = _term_frequencies(terms, vocabulary)
    for start in range(0, len(item_ids), items_per_tile):
        ids = item_ids[start : start + items_per_tile]
        tile_slice = slice(*item_index.searchsorted([start, start + items_per_tile]))
        tile_terms, column = np.unique(term_ids[tile_slice], return_inverse=True)
        matrix = np.zeros((len(ids), len(tile_terms)), weights.dtype)
        matrix[item_index[tile_slice] - start, column] = weights[term_ids[tile_slice]]
        yield _ItemTile(ids, tile_terms, matrix)


def _top_k_per_partition(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast[_Bm25Scorer],
    share: slice,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top ``k`` documents for each item in the tiles selected by ``share``."""
    scorer = shared.value
    tiles = scorer.tiles[share]
    top_k_by_tile = [_TopKDocuments(len(tile.item_ids), k) for tile in tiles]
    for batch in batches:
        for start in range(0, len(batch), _TILE_DOCUMENTS):
            postings = scorer.postings(batch.slice(start, _TILE_DOCUMENTS))
            for tile, top_k in zip(tiles, top_k_by_tile):
                top_k.admit(scorer.scores(tile, postings), postings.doc_ids)
    for tile, top_k in zip(tiles, top_k_by_tile):
        nonzero = np.nonzero(top_k.scores)
        columns = [
            tile.item_ids[nonzero[0]],
            top_k.doc_ids[nonzero],
            top_k.scores[nonzero],
        ]
        yield pa.record_batch(columns, ["item_id", "doc_id", "score"])


def _select_top_k(hits: DataFrame, k: int, *within: Column) -> DataFrame:
    window = Window.partitionBy("item_id", *within).orderBy(desc("score"), "doc_id")
    ranked = hits.select(
        "item_id", row_number().over(window).alias("rank"), "doc_id", "score"
    )
    return ranked.filter(col("rank") <= k)
