"""Multi-pattern substring search across many texts.

Phrases and texts are never compared pairwise. Each text is scanned once, and its candidate
substrings are joined with the phrases, so both sides can be any size. Candidates are prefiltered
map-side with a broadcast bitmap of phrase hashes (a single-hash Bloom filter). The bitmap size is
capped: as it saturates, more false positives reach the join, but the result does not change.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit

from rimeforge.operators.joins import join_dimension
from rimeforge.sources.scratch import materialize
from rimeforge.sources.shipping import ship_library

# An odd multiplier for polynomial hashes: 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
# The bitmap has about 2**_SPARE_BITS bits per phrase, capped at 2**_MAX_BITS bits in total.
_SPARE_BITS, _MAX_BITS = 8, 30
# Hash salts that distinguish a complete phrase from a prefix of a longer one.
_WHOLE, _BEGINNING = 0, 1 << 40


def find_phrases(
    texts: DataFrame, key: str, text: str, phrases: DataFrame
) -> DataFrame:
    """Return one row for each row of ``texts`` and non-empty phrase found in its ``text`` column.

    ``key`` must be unique in ``texts``. ``phrases`` must have a single column, which replaces
    ``text`` in the result. Phrases are matched literally.
    """
    (phrase_col,) = phrases.columns
    phrases = materialize(phrases.filter(col(phrase_col) != ""), "phrases")
    return join_dimension(
        _find_candidate_substrings(texts, text, phrases),
        phrases,
        phrase_col,
        "left_semi",
        [key],
    )


class _SubstringHasher:
    """Concatenated texts with prefix sums for hashing any substring in constant time."""

    def __init__(self, texts: pa.Array) -> None:
        strings = texts.fill_null("").to_pylist()
        self.joined = "".join(strings)
        self.lengths = np.fromiter(map(len, strings), np.int64)
        self.ends = self.lengths.cumsum()
        code_points = np.frombuffer(self.joined.encode("utf-32-le"), "<u4") + np.uint64(
            1
        )
        powers = np.full(len(code_points), _HASH_BASE, np.uint64).cumprod()
        self._inverse_powers = np.full(
            len(code_points), pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()
        self._sums = np.append(np.uint64(0), (code_points * powers).cumsum())

    def bits(self, starts: np.ndarray, length, salt: int, n_bits: int) -> np.ndarray:
        """Return each substring's index in a bitmap of ``2**n_bits`` bits."""
        sums = self._sums[starts + length] - self._sums[starts]
        hashes = (sums * self._inverse_powers[starts] + salt) * np.uint64(_HASH_BASE)
        return ((hashes ^ hashes >> 32) * np.uint64(_HASH_BASE) >> 64 - n_bits).astype(
            np.int64
        )


@dataclass(frozen=True)
class _Sieve:
    """Phrase lengths, plus a Bloom filter of phrases and their prefixes of length 1, 2, 4, ..."""

    lengths: frozenset[int]
    n_bits: int
    bitmap: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame) -> "_Sieve":
        n_phrases, lengths = phrases.agg(
            count("*"), collect_set(F.length(phrases[0]))
        ).first()
        n_bits = min(n_phrases.bit_length() + _SPARE_BITS, _MAX_BITS)

        def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for hasher in (_SubstringHasher(batch.column(0)) for batch in batches):
                starts = hasher.ends - hasher.lengths
                bits = [hasher.bits(starts, hasher.lengths, _WHOLE, n_bits)]
                for length in _powers_of_two(hasher.lengths.max(initial=0)):
                    prefix_starts = starts[hasher.lengths > length]
                    bits.append(hasher.bits(prefix_starts, length, _BEGINNING, n_bits))
                yield pa.record_batch({"bit": np.concatenate(bits)})

        bitmap_words = (
            phrases.mapInArrow(hash_phrases, "bit bigint")
            .groupBy(expr("bit DIV 64").alias("at"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word"))
            .toArrow()
        )
        bitmap = np.zeros(2**n_bits // 64, np.int64)
        bitmap[bitmap_words["at"].to_numpy()] = bitmap_words["word"].to_numpy()
        return cls(frozenset(lengths), n_bits, bitmap)

    def sift(self, hasher: _SubstringHasher) -> Iterator[tuple[int, str]]:
        """Yield (text index, substring) for each candidate match, including duplicates."""
        text_indices = np.repeat(np.arange(len(hasher.lengths)), hasher.lengths)
        starts = np.arange(len(text_indices))
        remaining = hasher.ends[text_indices] - starts
        prefix_lengths = _powers_of_two(max(self.lengths, default=0))
        for length in sorted(self.lengths.union(prefix_lengths)):
            starts = starts[remaining[starts] >= length]
            if not len(starts):
                return
            if length in self.lengths:
                hits = self._passing(hasher, starts, length, _WHOLE)
                substrings = (
                    hasher.joined[start : start + length] for start in hits.tolist()
                )
                yield from zip(text_indices[hits].tolist(), substrings)
            if length in prefix_lengths:
                starts = self._passing(hasher, starts, length, _BEGINNING)

    def _passing(
        self, hasher: _SubstringHasher, starts: np.ndarray, length: int, salt: int
    ) -> np.ndarray:
        bits = hasher.bits(starts, length, salt, self.n_bits)
        return starts[self.bitmap[bits >> 6] >> (bits & 63) & 1 == 1]


def _powers_of_two(limit: int) -> list[int]:
    return [2**exponent for exponent in range(int(limit).bit_length())]


def _find_candidate_substrings(
    texts: DataFrame, text: str, phrases: DataFrame
) -> DataFrame:
    """Replace each text with one row per distinct substring that passes the Bloom filter."""
    ship_library(texts.sparkSession)
    (phrase_col,) = phrases.columns
    bloom_filter = texts.sparkSession.sparkContext.broadcast(_Sieve.of(phrases))

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if candidates := set(
                bloom_filter.value.sift(_SubstringHasher(batch[text]))
            ):
                indices, substrings = map(pa.array, zip(*candidates))
                yield batch.drop_columns(text).take(indices).append_column(
                    phrase_col, substrings
                )

    return texts.mapInArrow(
        extract_candidates,
        texts.drop(text).withColumn(phrase_col, lit("")).schema.toNullable(),
    )
