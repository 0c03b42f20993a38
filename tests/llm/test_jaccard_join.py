import random
import re
from itertools import combinations

import numpy as np
import pytest

from rimeforge.llm import queries, tiles
from rimeforge.llm.jaccard_join import (
    _prefix_for_recall,
    drop_near_duplicates,
    jaccard_join,
)
from rimeforge.llm.tables import read_table
from rimeforge.llm.tiles import compare_in_buckets, connect_in_buckets
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    reference_components,
    make_documents_df,
    mutate_text,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, rows, collect_job_metrics
from tests.test_recovery import with_shuffle_loss

RESULT_COLUMNS = ("doc_id", "n_links", "class_id")


def brute_force_components(texts, threshold=0.8):
    shingles = {}
    for doc_id, text in texts:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        shingles[doc_id] = {
            hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
        }
    links = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        / (len(shingles[a]) + len(shingles[b]) - overlap)
        >= threshold
    ]
    return reference_components(shingles, links)


def test_query_matches_brute_force(spark, sample_dir):
    texts = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert rows(
        queries.near_duplicate_documents(spark, sample_dir), *RESULT_COLUMNS
    ) == brute_force_components(texts)


def test_handles_skewed_groups_chains_and_shared_passages(spark, as_if_large):
    rng = random.Random(1)
    base = random_text(rng, 60)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 100)]
    for _ in range(40):
        chain.append(mutate_text(rng, chain[-1], 1))
    texts = (
        [f"{base} {random_text(rng, 2)}" for _ in range(900)]
        + [random_text(rng, 30)] * 600
        + chain
    )
    texts += [f"{passage} {random_text(rng, 20)}" for _ in range(100)]
    rng.shuffle(texts)
    docs = make_documents_df(spark, texts).repartition(5)
    expected = brute_force_components(enumerate(texts))
    assert rows(jaccard_join(docs), *RESULT_COLUMNS) == expected
    components_df = jaccard_join(docs, count_links=False)
    assert rows(components_df, "doc_id", "class_id") == [row[::2] for row in expected]


def test_adds_trees_when_no_prefix_meets_target_recall(spark):
    rng = random.Random(5)
    texts = [
        f"{base} {random_text(rng, 40)}"
        for base in [random_text(rng, 24) for _ in range(50)] * 2
    ]
    joined_df = jaccard_join(make_documents_df(spark, texts), 0.15, n_trees=2)
    assert rows(joined_df, *RESULT_COLUMNS) == brute_force_components(
        enumerate(texts), 0.15
    )


def test_connect_in_buckets_scales_shuffle_linearly_and_finds_sparse_links(spark):
    def compute_similarities(left, right):
        # All positive IDs match each other. Negative IDs match adjacent IDs; -1 also matches 77.
        a, b = np.ix_(left["id"], right["id"])
        return np.where(
            (a > 0) & (b > 0) | (abs(a - b) == 1) | (a * b == -77), 1.0, np.nan
        )

    def check_components(n):
        ids = [-20, -3, -2, -1, *range(1, n)]
        df = make_df(
            spark,
            [(item_id, random.randbytes(2000)) for item_id in ids],
            "id long, x binary",
        )
        items = df.selectExpr("*", "1L AS copies", "0.02D AS load")
        members = df.selectExpr("0L AS bucket", "id")
        links = rows(
            connect_in_buckets(
                members, items, compute_similarities, compute_similarities
            ),
            "id",
            "least",
        )
        assert [
            component_id for *_, component_id in reference_components(ids, links)
        ] == [-20, *[-3] * (n + 2)]

    small_bytes, large_bytes = (
        collect_job_metrics(spark, lambda: check_components(n)).bytes_shuffled
        for n in (1000, 2000)
    )
    assert large_bytes < 2.2 * small_bytes


def test_prefixes_shorten_until_target_recall_is_met(spark):
    rng = random.Random(2)
    originals = [random_text(rng, 100) for _ in range(300)]
    texts = originals + [mutate_text(rng, text, 5) for text in originals]
    n_expected = sum(
        n_links for _, n_links, _ in brute_force_components(enumerate(texts), 0.5)
    )
    docs = make_documents_df(spark, texts)
    n_low_recall, n_high_recall = (
        jaccard_join(docs, 0.5, recall=recall).groupBy().sum("n_links").first()[0]
        for recall in (0.6, 0.99)
    )
    assert (
        0.55 * n_expected
        < n_low_recall
        < 0.97 * n_expected
        < n_high_recall
        <= n_expected
    )


def test_handles_edge_case_texts_and_inclusive_threshold(spark):
    long_text = random_text(random.Random(3), 200_000)
    texts = [None, "", "?!", "Two words", "two, WORDS!", "two"]
    texts += [long_text, f"{long_text} end", long_text[: len(long_text) // 2]]
    texts += ["a b c d e f g h", "a b c d e f g h i", "a b c d e f g"]
    expected = brute_force_components(enumerate(texts))
    assert expected[9:] == [(9, 1, 9), (10, 1, 9), (11, 0, 11)]
    assert (
        rows(jaccard_join(make_documents_df(spark, texts)), *RESULT_COLUMNS) == expected
    )


def test_finds_near_duplicates_when_each_document_fills_a_block(spark, monkeypatch):
    monkeypatch.setattr("rimeforge.llm.jaccard_join._BLOCK_BYTES", 100)
    rng = random.Random(6)
    texts = [
        f"{base} {random_text(rng, 2)}"
        for base in [random_text(rng, 80) for _ in range(12)] * 4
    ]
    assert rows(
        jaccard_join(make_documents_df(spark, texts)), *RESULT_COLUMNS
    ) == brute_force_components(enumerate(texts))


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    data = [
        (5, "same"),
        (3, "same"),
        (3, "same"),
        (None, "same"),
        (7, "one"),
        (7, "other"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, data), "kept", "class_id", "paths", "checksum"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and rows(deduped_df, "doc_id") == [
        (None,),
        (3,),
        (7,),
    ]
    assert_conflicting_columns_preserved(
        deduped_df, "kept", "class_id", "paths", "checksum"
    )


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert rows(drop_near_duplicates(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError):
        jaccard_join(make_documents_df(spark, []), threshold=0)


def test_tiles_compare_each_pair_once_when_buckets_span_blocks(spark):
    rng = random.Random(4)
    buckets = [
        range(100),
        *(rng.sample(range(300), rng.randrange(1, 9)) for _ in range(80)),
    ]
    shares_bucket = np.zeros((300, 300), bool)
    for ids in buckets:
        shares_bucket[np.ix_(ids, ids)] = True
    members = [
        (bucket_id, item_id) for bucket_id, ids in enumerate(buckets) for item_id in ids
    ]

    def compute_similarities(left, right):
        if len(left) > 40:
            raise ValueError("a block is too large")
        return np.where(shares_bucket[np.ix_(left["id"], right["id"])], 1.0, np.nan)

    items = spark.range(300).selectExpr("id", "1L AS copies", "0.05D AS load")
    members = make_df(spark, members, "bucket bigint, id bigint")
    links = compare_in_buckets(members, items, compute_similarities)
    expected = [
        (item_id, n - 1) for item_id, n in enumerate(shares_bucket.sum(axis=1)) if n > 1
    ]
    assert rows(links.groupBy("id").sum("n_links")) == expected


def test_tiles_recover_from_shuffle_data_loss(spark, as_if_large, monkeypatch):
    recomputed = []
    monkeypatch.setattr(
        tiles, "materialize", with_shuffle_loss(spark, tiles.materialize, recomputed)
    )
    items = spark.range(60).selectExpr("id", "1L AS copies", "0.1D AS load")
    members = items.selectExpr("id % 2 AS bucket", "id")
    links = compare_in_buckets(
        members, items, lambda *sides: np.ones(list(map(len, sides)))
    )
    assert rows(links.groupBy("id").sum("n_links")) == [
        (item_id, 29) for item_id in range(60)
    ]
    assert "links" in recomputed


def test_large_high_similarity_group_does_not_mask_low_similarity_links(spark):
    def get_prefix_length(*link_rows):
        links = make_df(spark, link_rows, "weakest double, n_partners bigint")
        return _prefix_for_recall(
            links, depth=8, threshold=0.8, recall=0.9999, n_trees=32
        )

    strong, weak = (0.97, 10**8), (0.8, 50)
    assert (
        get_prefix_length(strong, weak)
        == get_prefix_length(weak)
        < get_prefix_length(strong)
    )
