"""Compute exact token counts without materializing the tokens.

A text's token count is the sum of its pre-tokens' counts, which come from a two-tier lookup. The
first tier is a compact broadcast table of frequent pre-tokens, probed one batch at a time. Misses
fall back to a per-worker cache that encodes unseen pre-tokens. Pre-tokens are never shuffled, and
the table's contents affect only performance, not the counts.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rimeforge.llm.arrays import mix_hashes
from rimeforge.llm.bpe import broadcast_tokenizer, codec_of
from rimeforge.llm.pretokens import PreTokenCache
from rimeforge.llm.samples import sample_texts
from rimeforge.llm.tasks import add_columns, map_batches, pieces, sanitize_text

# A key is 16 bytes: the pre-token itself, with its length in the last byte.
_MAX_KEY_BYTES = 15
_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# Number of tasks that each select the most frequent pre-tokens from one partition of the sample.
_CANDIDATE_TASKS = 4


@dataclass(frozen=True)
class LengthTable:
    """An open-addressing hash table mapping short pre-tokens to their token counts.

    Each slot takes 17 bytes and stores the full pre-token, so there are no false positives. A
    length of 0 marks an empty slot.
    """

    heads: np.ndarray
    tails: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pre_tokens: pa.Array, lengths: np.ndarray) -> "LengthTable":
        n_slots = 1 << (2 * len(lengths)).bit_length()
        table = cls(
            *(np.zeros(n_slots, dtype) for dtype in (np.uint64, np.uint64, np.uint8))
        )
        heads, tails = _pack_keys(pre_tokens)
        for slot, *entry in zip(
            table._home(heads, tails).tolist(), heads, tails, lengths
        ):
            while table.lengths[slot]:
                slot = (slot + 1) % n_slots
            table.heads[slot], table.tails[slot], table.lengths[slot] = entry
        return table

    def look_up(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        heads, tails = _pack_keys(pre_tokens)
        counts = np.zeros(len(pre_tokens), np.int64)
        pending = np.arange(len(pre_tokens))
        slots = self._home(heads, tails)
        while len(pending):
            is_hit = (self.heads[slots] == heads[pending]) & (
                self.tails[slots] == tails[pending]
            )
            lengths = self.lengths[slots]
            counts[pending] = lengths * is_hit
            is_collision = ~is_hit & (lengths > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.lengths)
        return counts

    def _home(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        return (mix_hashes(heads ^ mix_hashes(tails)) & (len(self.lengths) - 1)).astype(
            np.int64
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    limit: int = 1024,
    max_entries: int = 100_000,
    n_sampled: int = 4_000,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` columns for each full text.

    Counts match ``bpe.encode_texts``. The broadcast table holds up to ``max_entries`` of the most
    frequent pre-tokens in a sample of about ``n_sampled`` documents.

    Null or empty text has zero bytes and tokens. A text with exactly ``limit`` tokens is not over
    the limit. Duplicate rows get identical counts, and empty input produces empty output.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    length_table = build_length_table(
        sample_texts(docs, text, n_sampled), tokenizer, max_entries
    )
    broadcast_table = spark.sparkContext.broadcast(length_table)

    def compute_counts(texts: pa.Array) -> dict:
        pre_tokenized = map(codec_of(tokenizer.value).pre_tokens, texts.to_pylist())
        pre_token_lists = pa.array(list(pre_tokenized), pa.list_(pa.string()))
        pre_tokens = pre_token_lists.flatten()
        lengths = broadcast_table.value.look_up(pre_tokens)
        misses = np.flatnonzero(lengths == 0)
        cache = _worker_cache(tokenizer.value)
        lengths[misses] = [
            cache[pre_token] for pre_token in pre_tokens.take(misses).to_pylist()
        ]
        n_tokens = np.diff(np.append(0, lengths.cumsum())[pre_token_lists.offsets])
        return {"n_bytes": pc.binary_length(texts), "n_tokens": n_tokens}

    with_counts = add_columns(
        docs, sanitize_text(text), "n_bytes bigint, n_tokens bigint", compute_counts
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)


def build_length_table(
    sample: DataFrame, tokenizer: Broadcast, max_entries: int
) -> LengthTable:
    """Build a table of the most frequent short pre-tokens in a bounded sample's ``text`` column."""

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenize = codec_of(tokenizer.value).pre_tokens
        cache = _worker_cache(tokenizer.value)
        frequencies = Counter()
        for texts in (chunk for batch in batches for chunk in pieces(batch["text"])):
            for text in texts.to_pylist():
                frequencies.update(pre_tokenize(text))
        rows = [
            {"pre_token": pre_token, "n_tokens": cache[pre_token], "n_seen": frequency}
            for pre_token, frequency in frequencies.most_common(max_entries)
            if frequency > 1 and len(pre_token.encode()) <= _MAX_KEY_BYTES
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    schema = "pre_token string, n_tokens bigint, n_seen bigint"
    candidates = map_batches(
        sample.repartition(_CANDIDATE_TASKS), select_candidates, schema
    ).toArrow()
    totals = candidates.group_by(["pre_token", "n_tokens"]).aggregate(
        [("n_seen", "sum")]
    )
    top_k = totals.sort_by([("n_seen_sum", "descending")])[:max_entries]
    return LengthTable.of(
        top_k["pre_token"].combine_chunks(), top_k["n_tokens"].to_numpy()
    )


@lru_cache(maxsize=2)
def _worker_cache(file_text: str) -> PreTokenCache:
    codec = codec_of(file_text)
    return PreTokenCache(lambda pre_token: len(codec.ids_of(pre_token)))


def _pack_keys(pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each key into two uint64s. Oversized pre-tokens get a length that matches no entry."""
    sizes = pc.binary_length(pre_tokens).to_numpy()
    binary_list = pa.ListArray.from_arrays(
        [0, len(sizes)], pre_tokens.cast(pa.binary())
    )
    data = pc.binary_join(binary_list, b"")[0].as_py() + bytes(16)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    starts = sizes.cumsum() - sizes
    heads = uint64_view[starts] & _PREFIX_MASKS[sizes.clip(0, 8)]
    tails = uint64_view[starts + 8] & _PREFIX_MASKS[(sizes - 8).clip(0, 7)]
    return heads, tails | sizes.clip(0, _MAX_KEY_BYTES + 1).astype(np.uint64) << 56
