import hashlib
from collections import Counter

import pytest
import xxhash

from rimeforge.llm import queries
from rimeforge.llm.sharding import (
    DEFAULT_SLOTS,
    assign_shards,
    assign_slots,
    shard_names,
    write_shards,
)
from rimeforge.llm.tables import read_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows


def reference_round_robin(shards, n_slots):
    seeds = {
        shard: int(hashlib.sha256(shard.encode()).hexdigest(), 16)
        for shard in sorted(shards)
    }
    slot_to_shard, n_probes = {}, Counter()
    for i in range(n_slots):
        shard = list(seeds)[i % len(seeds)]
        stride_seed, offset = divmod(seeds[shard], n_slots)
        while (
            slot := (offset + n_probes[shard] * (stride_seed % (n_slots - 1) + 1))
            % n_slots
        ) in slot_to_shard:
            n_probes[shard] += 1
        slot_to_shard[slot] = shard
    return slot_to_shard


def test_slot_assignment_is_balanced_and_order_independent():
    slot_to_shard = assign_slots(shard_names(100))
    assert set(Counter(slot_to_shard).values()) == {655, 656}
    assert assign_slots(shard_names(100)[::-1]) == slot_to_shard


def test_adding_shard_moves_few_slots_between_existing_shards():
    before = assign_slots(shard_names(50))
    after = assign_slots([*shard_names(50), "new"])
    assert (
        sum(old != new != "new" for old, new in zip(before, after))
        < 0.01 * DEFAULT_SLOTS
    )


@pytest.mark.parametrize(
    "shards, n_slots", [([], 7), (["a", "a"], 7), (["a"], 9), ("abc", 2)]
)
def test_rejects_invalid_shards_or_slot_count(shards, n_slots):
    with pytest.raises(ValueError):
        assign_slots(shards, n_slots)


def test_query_assigns_shards_by_hash_without_shuffle(spark, sample_dir):
    def compute_slot(doc_id):
        digest = xxhash.xxh64_digest(str(doc_id).encode(), seed=42)
        return int.from_bytes(digest, signed=True) % DEFAULT_SLOTS

    slot_to_shard = reference_round_robin(shard_names(queries.N_SHARDS), DEFAULT_SLOTS)
    sharded_df = queries.document_shards(spark, sample_dir)
    plan = get_physical_plan(sharded_df)
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )
    ids = rows(read_table(spark, sample_dir, "documents"), "doc_id")
    assert rows(sharded_df) == [
        (doc_id, compute_slot(doc_id), slot_to_shard[compute_slot(doc_id)])
        for (doc_id,) in ids
    ]


def test_handles_edge_case_keys_and_conflicting_columns(spark):
    texts = [None, "", "x" * 10**6 + "a", "x" * 10**6 + "b"] * 2
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "slot", "shard", "rows", "slots"
    )
    sharded_df = assign_shards(docs, shard_names(5), key="text")
    assert (
        sorted(
            Counter(rows(sharded_df.dropna(subset="shard"), "slot", "shard")).values()
        )
        == [2] * 4
    )
    assert_conflicting_columns_preserved(sharded_df, "rows", "slots")
    assert rows(assign_shards(make_documents_df(spark, []), ["only"])) == []


def test_written_shards_contain_all_rows(spark, target):
    docs = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "string(id) AS text"
    )
    write_shards(docs, target, shard_names(4))
    assert rows(spark.read.parquet(target)) == rows(assign_shards(docs, shard_names(4)))


def test_documents_are_written_to_assigned_shards(spark, sample_dir):
    written_df = queries.written_shards(spark, sample_dir)
    assert rows(written_df.drop("n_bytes")) == rows(
        queries.document_shards(spark, sample_dir)
    )
    sizes_df = read_table(spark, sample_dir, "documents").selectExpr(
        "doc_id", "octet_length(text)"
    )
    assert rows(written_df, "doc_id", "n_bytes") == rows(sizes_df)
