"""Shard assignment using Maglev consistent hashing.

The lookup table has a prime number of slots. Each shard has its own permutation of the slots,
defined by an offset and a stride hashed from its name, and shards claim their next free slot in
round-robin order (Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer",
2016). Slot counts therefore differ by at most one between shards, and adding or removing a shard
remaps few keys besides its own.

Assigning a row takes one hash and one lookup in the broadcast table, with no Python UDF or shuffle.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, get, lit, pmod, posexplode, xxhash64

from rimeforge.functions.constants import collection_literal

# With at least 100 slots per shard, slot counts differ by at most 1%.
DEFAULT_SLOTS = 65_537
_MAX_SLOTS = 2**21


def shard_names(n_shards: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(n_shards)]


def assign_slots(shards: Sequence[str], n_slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard that owns each slot, independent of the order of ``shards``."""
    if not 0 < len(set(shards)) == len(shards) <= n_slots:
        raise ValueError(
            f"there must be 1 to {n_slots} shards, each with a name of its own"
        )
    if n_slots > _MAX_SLOTS or not _is_prime(n_slots):
        raise ValueError(
            f"the number of slots must be a prime below {_MAX_SLOTS}, not {n_slots}"
        )
    owners = [None] * n_slots
    round_robin = cycle(
        [(shard, _slot_permutation(shard, n_slots)) for shard in sorted(shards)]
    )
    for shard, permutation in islice(round_robin, n_slots):
        owners[next(slot for slot in permutation if owners[slot] is None)] = shard
    return owners


def build_slot_table(
    spark: SparkSession, shards: Sequence[str], n_slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Build the lookup table that maps each ``slot`` to its ``shard``."""
    indices = {shard: index for index, shard in enumerate(shards)}
    owners = collection_literal(
        [indices[shard] for shard in assign_slots(shards, n_slots)], "array<int>"
    )
    slots = spark.range(1, numPartitions=1).select(
        posexplode(owners).alias("slot", "number")
    )
    names = collection_literal(list(shards), "array<string>")
    return slots.select("slot", get(names, "number").alias("shard"))


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add the ``slot`` that each row's key hashes to and the ``shard`` that owns it.

    The full key is hashed as a string, so 7 maps to the same slot as an int, bigint or string.
    Duplicate keys share a shard, as do all null keys. Empty input gives empty output. Keep
    ``n_slots`` fixed when the shards change, otherwise all keys are remapped.
    """
    slot = pmod(xxhash64(col(key).cast("string")), lit(n_slots)).cast("int")
    with_slot = df.withColumn("slot", slot).drop("shard").alias("rows")
    lookup = build_slot_table(df.sparkSession, shards, n_slots).alias("slots")
    sharded = with_slot.join(
        broadcast(lookup), col("rows.slot") == col("slots.slot"), "left"
    )
    return sharded.select("rows.*", "slots.shard")


def write_shards(
    df: DataFrame,
    path: str,
    shards: Sequence[str],
    key: str = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write ``df`` to a new directory as Parquet partitioned by shard, and read it back.

    The rebalance hint lets Spark split a skewed shard, such as one with a hot key, across tasks.
    """
    sharded = assign_shards(df, shards, key, n_slots)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _slot_permutation(shard: str, n_slots: int) -> Iterator[int]:
    """Yield slots in a shard's preference order. ``n_slots`` is prime, so any stride visits all."""
    seed = int.from_bytes(hashlib.sha256(shard.encode()).digest())
    offset = seed % n_slots
    stride = seed // n_slots % (n_slots - 1) + 1
    return (slot % n_slots for slot in count(offset, stride))


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
