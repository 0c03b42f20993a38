"""Many-to-one joins that handle key skew with salting and broadcasting."""

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    length,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from rimeforge.functions.constants import collection_literal
from rimeforge.settings import get_shuffle_partitions
from rimeforge.sources.scratch import materialize

# Maximum size of a table that this library broadcasts explicitly.
MAX_BROADCAST_BYTES = 2**27

# Target sample size for hot key detection, independent of the input size.
_SAMPLE_BYTES = 4 * 2**20
_MIN_SAMPLE_FRACTION = 1e-6
# Key counts below this threshold may be sampling noise.
_MIN_SAMPLED_ROWS = 20
# Any further key holds under 0.4% of the rows, and is left to Spark's adaptive skew handling.
_MAX_HOT_KEYS = 256
# Using several salts per task evens out hash partitioning collisions.
_SALTS_PER_TASK = 16

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_SALT = "_salt"

_MAX_KEPT_SAMPLES = 1024
_sample_cache: WeakKeyDictionary = WeakKeyDictionary()


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact`` with ``dim``, salting hot keys. Join keys must match in name and type.

    Returns the same rows as ``fact.join(dim, key, how)``, and uses the same plan if either side is
    under Spark's broadcast threshold. Otherwise each hot key is salted across several tasks, and
    its row in ``dim`` is replicated for each salt.

    Hot keys are sampled from the key columns of a stored table, once per application. To avoid
    recomputation, a ``fact`` produced by a join, explode or aggregation is materialized first.
    The sample affects only partitioning, never the result, so for a stream, or a ``fact`` that is
    not worth materializing, pass a table with a similar key distribution as ``sample_from``.

    The salt is a hash of ``spread_by`` (all columns by default), which should distinguish the
    rows. Unlike a random salt, a hash is deterministic across task retries.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    key = [key] if isinstance(key, str) else list(key)
    for name in key:
        if (
            fact.schema[name].dataType.simpleString()
            != dim.schema[name].dataType.simpleString()
        ):
            raise TypeError(f"the join key {name} has different types on the two sides")

    sample_source = fact if sample_from is None else sample_from
    has_small_side = _get_max_input_bytes(sample_source) <= _get_broadcast_threshold(
        dim
    ) or _is_broadcastable(dim)
    if has_small_side or sample_source.isStreaming:
        return fact.join(dim, key, how)
    if sample_from is None and not _is_scan_only(
        fact._jdf.queryExecution().optimizedPlan()
    ):
        sample_source = fact = materialize(fact, "fact")
    salt_counts = _compute_salt_counts(sample_source, key)
    if not salt_counts:
        return fact.join(dim, key, how)

    salt_count_map = map_from_arrays(
        collection_literal(list(salt_counts), "array<bigint>"),
        collection_literal(list(salt_counts.values()), "array<int>"),
    )
    n_salts = try_element_at(salt_count_map, xxhash64(*key))
    row_hash = xxhash64(*(spread_by or fact.columns))
    fact_salt = when(
        n_salts.isNotNull(), pmod(row_hash, n_salts).cast("int")
    ).otherwise(0)
    dim_salts = explode(sequence(lit(0), coalesce(n_salts - 1, lit(0))))
    salted_fact = fact.withColumn(_SALT, fact_salt)
    salted_dim = dim.withColumn(_SALT, dim_salts)
    return salted_fact.join(salted_dim, [*key, _SALT], how).drop(_SALT)


def join_characters(
    fact: DataFrame, characters: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join with a lookup table of short values that has at most one row per code point.

    Unicode has 1,114,112 code points, so the table's row count is bounded at any data volume.
    It is broadcast to avoid shuffling ``fact``, unless its values are very long. Keys longer than
    one code point never match.
    """
    return fact.join(broadcast_if_small(characters.filter(length(key) == 1)), key, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame with few rows if it fits in ``MAX_BROADCAST_BYTES``.

    If Spark's estimate exceeds the limit, ``df`` is materialized first to get its actual size.
    """
    if estimated_bytes(df) > MAX_BROADCAST_BYTES:
        df = materialize(df, "broadcast")
    return broadcast(df) if estimated_bytes(df) <= MAX_BROADCAST_BYTES else df


def with_known_size(dim: DataFrame, label: str) -> DataFrame:
    """Materialize an aggregate, unless already broadcastable, so joins are planned by actual size.

    Spark estimates an aggregate to be as large as its input, so it would shuffle the other side of
    the join before discovering that the aggregate is small enough to broadcast.
    """
    return dim if _is_broadcastable(dim) else materialize(dim, label)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    return estimated_bytes(df) <= _get_broadcast_threshold(df)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_max_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest table that ``df`` reads."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(inputs.apply(i).stats().sizeInBytes() for i in range(inputs.size()))


def _is_scan_only(plan) -> bool:
    """Return whether a plan contains only scans, projections, filters and unions."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    is_narrow = not children or plan.nodeName() in ("Project", "Filter", "Union")
    return is_narrow and all(map(_is_scan_only, children))


def _compute_salt_counts(table: DataFrame, key: list[str]) -> dict[int, int]:
    """Return salt counts by key hash for keys that would fill at least half a shuffle partition."""
    key_counts = dict(
        _sample_key_counts(table.select(xxhash64(*key).alias("key_hash")))
    )
    rows_per_task = key_counts.pop(None, 0) / get_shuffle_partitions(table.sparkSession)
    return {
        key_hash: math.ceil(_SALTS_PER_TASK * n_rows / rows_per_task)
        for key_hash, n_rows in key_counts.items()
        if n_rows >= max(rows_per_task / 2, _MIN_SAMPLED_ROWS)
    }


def _sample_key_counts(hashes: DataFrame) -> list[Row]:
    """Return sampled counts of the most frequent ``key_hash`` values, with the total under null."""
    cache = _sample_cache.setdefault(hashes.sparkSession.sparkContext, {})
    n_bytes = _get_max_input_bytes(hashes)
    cache_key = (hashes._jdf.queryExecution().optimizedPlan().semanticHash(), n_bytes)
    if cache_key not in cache:
        if len(cache) >= _MAX_KEPT_SAMPLES:
            cache.clear()
        fraction = max(
            _SAMPLE_BYTES / max(n_bytes, _SAMPLE_BYTES), _MIN_SAMPLE_FRACTION
        )
        counts_with_total = hashes.sample(fraction, seed=0).rollup("key_hash").count()
        cache[cache_key] = counts_with_total.orderBy(desc("count")).take(
            _MAX_HOT_KEYS + 1
        )
    return cache[cache_key]
