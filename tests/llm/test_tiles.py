"""Tests for tiles with an empty build side or a probe side too large for one task."""

import numpy as np
import pytest

from rimeforge.llm.tiles import compare_in_buckets
from tests.support import make_df, rows


def test_handles_empty_blocks(spark):
    # Each item fills a block, so hashing leaves about a third of the blocks empty.
    items = spark.range(60).selectExpr("id", "1L AS copies", "1D AS load")
    members = items.selectExpr("id % 15 AS bucket", "id")
    links = compare_in_buckets(
        members, items, lambda *sides: np.ones(list(map(len, sides)))
    )
    assert rows(links.groupBy("id").sum("n_links")) == [
        (item_id, 3) for item_id in range(60)
    ]


@pytest.mark.parametrize("n_hosts", [2, 50])
def test_probes_from_many_small_groups_are_split_across_tiles(
    spark, as_if_large, n_hosts
):
    n_probes = 600
    items = spark.range(n_hosts + 2 * n_probes).selectExpr(
        "id", "1L AS copies", "0.05D AS load"
    )
    ids_by_hash = [
        row.id
        for row in items.selectExpr("id", "xxhash64(id) h").orderBy("h").collect()
    ]
    # Grouping by minimum hash puts each probe with its partner. It also shares a bucket with the last build item.
    build_ids = [ids_by_hash[0], *ids_by_hash[2 * n_probes + 1 :]]
    partner_ids = ids_by_hash[1 : n_probes + 1]
    probe_ids = ids_by_hash[n_probes + 1 : 2 * n_probes + 1]
    buckets = [
        build_ids,
        *zip(partner_ids, probe_ids),
        *((probe_id, build_ids[-1]) for probe_id in probe_ids),
    ]
    shares_bucket = np.zeros((len(ids_by_hash),) * 2, bool)
    for ids in buckets:
        shares_bucket[np.ix_(ids, ids)] = True

    def compute_similarities(left, right):
        if len(right) > 50:
            raise ValueError(f"a tile has {len(right)} guests, where a block is 20")
        return np.where(shares_bucket[np.ix_(left["id"], right["id"])], 1.0, np.nan)

    members = [
        (bucket_id, item_id) for bucket_id, ids in enumerate(buckets) for item_id in ids
    ]
    links = compare_in_buckets(
        make_df(spark, members, "bucket long, id long"), items, compute_similarities
    )
    expected = [(item_id, n - 1) for item_id, n in enumerate(shares_bucket.sum(axis=1))]
    assert rows(links.groupBy("id").sum("n_links")) == expected
