"""Row lookup by integer keys, at a cost that scales with the key count rather than the table size.

A semi join would scan the whole table, and shuffle it unless the key set is small. Instead, the
keys are converted into filters that need no shuffle:

1. A few ranges covering all keys. These are pushed down to the Parquet scan, which uses statistics
   to skip row groups. Single-key ranges also use dictionaries and stored Bloom filters.
2. An ``IN`` list for small key sets, or otherwise a broadcast Bloom filter of bounded size.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from rimeforge.functions.constants import collection_literal
from rimeforge.operators.joins import MAX_BROADCAST_BYTES, join_dimension
from rimeforge.operators.ordering import next_value, with_windows
from rimeforge.sources.scratch import materialize_measured

Keys = Collection[int | None] | DataFrame

_MAX_RANGES = 32
_MAX_IN_LIST_KEYS = 1024

# The Bloom filter sets six bits of one 64-bit word per key. At four keys per word, the false
# positive rate is 0.4%. Beyond 67 million keys its size is capped and the rate increases.
_BITS_PER_KEY = 6
_KEYS_PER_WORD = 4
_WORDS_PER_PAGE = 256
_MAX_PAGES = MAX_BROADCAST_BYTES // (8 * _WORDS_PER_PAGE)


@dataclass(frozen=True)
class KeySet:
    """A ``table`` of distinct keys and the inclusive ``ranges`` that cover them."""

    table: DataFrame
    n_keys: int
    ranges: Sequence[tuple[int, int]]
    listed: Sequence[int] | None = None

    @classmethod
    def of(cls, spark: SparkSession, keys: Keys) -> "KeySet":
        """Build a key set from a collection or a DataFrame's first column, dropping nulls."""
        if not isinstance(keys, DataFrame):
            key_list = sorted(set(keys) - {None})
            one_row = spark.range(1, numPartitions=1)
            keys = one_row.select(
                explode(collection_literal(key_list, "array<bigint>")).alias("key")
            )
            if len(key_list) <= _MAX_IN_LIST_KEYS:
                gaps = [
                    (low, high) for low, high in pairwise(key_list) if high - low > 1
                ]
                widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
                    : _MAX_RANGES - 1
                ]
                return cls(
                    keys,
                    len(key_list),
                    _build_ranges(key_list[:1] + key_list[-1:], widest_gaps),
                    key_list,
                )

        distinct_keys = (
            keys.select(keys[0].cast("bigint").alias("key")).dropna().distinct()
        )
        key_stats = struct(count("*"), F.min("key"), F.max("key"))
        table, (n_keys, low, high) = materialize_measured(
            distinct_keys, "keys", key_stats
        )
        if n_keys and high - low + 1 == n_keys:
            return cls(table, n_keys, [(low, high)])
        if n_keys <= _MAX_IN_LIST_KEYS:
            return cls.of(spark, [row.key for row in table.collect()])
        return cls(table, n_keys, _build_ranges([low, high], _find_widest_gaps(table)))

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Prefilter ``df`` by key without shuffling it. The result may include false positives."""
        predicates = (
            (
                f"`{key}` = {low}L"
                if low == high
                else f"`{key}` BETWEEN {low}L AND {high}L"
            )
            for low, high in self.ranges
        )
        in_range = df.filter(" OR ".join(predicates) or "false")
        if self._fills_its_ranges():
            return in_range
        if self.listed:
            return in_range.filter(
                f"`{key}` IN ({', '.join(f'{value}L' for value in self.listed)})"
            )
        return self._through_bloom_filter(in_range, key)

    def pick(self, df: DataFrame, key: str) -> DataFrame:
        """Return exactly the rows whose key is in the set, shuffling at most the prefiltered rows."""
        candidates = self.narrow(df, key)
        if self.listed or self._fills_its_ranges():
            return candidates
        keys = self.table.select(
            col("key").try_cast(df.schema[key].dataType).alias(key)
        )
        return join_dimension(candidates, keys, key, "left_semi", sample_from=df).to(
            df.schema
        )

    def _fills_its_ranges(self) -> bool:
        return sum(high - low + 1 for low, high in self.ranges) == self.n_keys

    def _through_bloom_filter(self, df: DataFrame, key: str) -> DataFrame:
        n_pages = min(
            math.ceil(self.n_keys / _KEYS_PER_WORD / _WORDS_PER_PAGE), _MAX_PAGES
        )
        empty_filter = df.sparkSession.range(n_pages * _WORDS_PER_PAGE).selectExpr(
            f"id DIV {_WORDS_PER_PAGE} AS _page",
            f"int(id % {_WORDS_PER_PAGE}) AS word",
            "0L bits",
        )
        pages = (
            empty_filter.union(self.table.select(*_bloom_position(col("key"), n_pages)))
            .repartition("_page")
            .groupBy("_page", "word")
            .agg(bit_or("bits").alias("bits"))
            .groupBy("_page")
            .agg(
                sort_array(collect_list(struct("word", "bits")))["bits"].alias("_words")
            )
        )
        page, word, mask = _bloom_position(df[key].cast("bigint"), n_pages)
        might_contain = get(pages["_words"], word).bitwiseAND(mask) == mask
        return df.join(
            broadcast(pages), (page == pages["_page"]) & might_contain, "left_semi"
        )


def _bloom_position(key: Column, n_pages: int) -> tuple[Column, Column, Column]:
    """Return a key's Bloom filter page index, word index within the page, and bit mask."""
    page_hash, bit_hash = (xxhash64(key, lit(seed)) for seed in range(2))
    one = lit(1).cast("bigint")
    mask = lit(0).cast("bigint")
    for i in range(_BITS_PER_KEY):
        position = shiftrightunsigned(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, position))
    word = (shiftrightunsigned(bit_hash, 6 * _BITS_PER_KEY) % _WORDS_PER_PAGE).cast(
        "int"
    )
    return pmod(page_hash, lit(n_pages)), word, mask


def _find_widest_gaps(keys: DataFrame) -> list[tuple[int, int]]:
    """Return the pairs of keys that bound the widest gaps, up to ``_MAX_RANGES - 1`` of them."""
    with_next = with_windows(keys, [], ["key"], following=next_value(col("key")))
    width = col("following").cast("decimal(20)") - col("key")
    gaps = with_next.filter(width > 1).orderBy(width.desc(), "key")
    return list(map(tuple, gaps.take(_MAX_RANGES - 1)))


def _build_ranges(
    bounds: Sequence[int], gaps: Sequence[tuple[int, int]]
) -> list[tuple[int, int]]:
    endpoints = sorted([*bounds, *(endpoint for gap in gaps for endpoint in gap)])
    return list(zip(endpoints[::2], endpoints[1::2]))
