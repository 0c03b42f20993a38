import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rimeforge.llm import lexical_search, queries
from rimeforge.llm.lexical_search import Bm25, rank_documents, terms_at_a_time
from rimeforge.llm.tasks import map_batches
from tests.llm.support import (
    VOCABULARY,
    make_documents_df,
    plain_terms,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, make_df, rows

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_bm25(texts, items, k, k1=20, b=50):
    term_counts = [
        (doc_id, Counter(plain_terms(text)))
        for doc_id, text in texts
        if plain_terms(text)
    ]
    n_documents = len(term_counts)
    n_terms = sum(term_freq.total() for _, term_freq in term_counts)
    doc_freq = Counter(term for _, term_freq in term_counts for term in term_freq)

    def score(term_freq, query_terms):
        length_norm = 100 - b + b * term_freq.total() * n_documents // n_terms
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * term_freq[term] // (1000 * term_freq[term] + k1 * length_norm))
            for term in query_terms & term_freq.keys()
        )

    ranks = []
    for item_id, query_text in items:
        query_terms = set(plain_terms(query_text))
        top_k = sorted(
            (-score(term_freq, query_terms), doc_id)
            for doc_id, term_freq in term_counts
        )[:k]
        ranks += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(ranks)


def test_query_matches_reference_sql(spark, sample_dir):
    ranked_df = queries.top_documents(spark, sample_dir)
    assert_matches_sql(ranked_df, queries.BEST_DOCUMENTS_SQL, sample_dir)


def test_breaks_ties_by_lowest_id_across_tiles_tasks_and_blocks(spark):
    rng = random.Random(1)
    duplicate_text = random_text(rng, 30)
    texts = [duplicate_text] * 1200 + [
        random_text(rng, rng.randrange(60)) for _ in range(1400)
    ]
    texts = list(zip(rng.sample(range(-2000, 2000), len(texts)), texts))
    items = list(
        enumerate([duplicate_text, *(random_text(rng, 12) for _ in range(70))])
    )
    docs = make_documents_df(spark, texts).repartition(3)
    items_df = make_df(spark, items, ITEM_SCHEMA)
    ranked_df = rank_documents(docs, items_df, 7, Bm25(12, 75), block_bytes=3500)
    assert rows(ranked_df) == brute_force_bm25(texts, items, 7, k1=12, b=75)


@pytest.mark.parametrize("k, n_shares", [(5, 2), (40, 5)])
def test_splits_items_when_results_exceed_task_limit(spark, monkeypatch, k, n_shares):
    rng, hit_counts = random.Random(3), []
    texts = list(enumerate(random_text(rng, 200) for _ in range(150)))
    items = list(enumerate(random_text(rng, 30) for _ in range(35)))

    def map_batches_spy(*args):
        hits = map_batches(*args)
        hit_counts.append(hits.count())
        return hits

    monkeypatch.setattr(lexical_search, "_TASK_RANKS", 300)
    monkeypatch.setattr(lexical_search, "map_batches", map_batches_spy)
    docs = make_documents_df(spark, texts).coalesce(1)
    items_df = make_df(spark, items, ITEM_SCHEMA)
    assert rows(rank_documents(docs, items_df, k)) == brute_force_bm25(texts, items, k)
    assert len(hit_counts) == n_shares and max(hit_counts) <= 300
    with pytest.raises(ValueError):
        rank_documents(docs, items_df, 301)


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(spark):
    long_text = random_text(random.Random(2), 200_000)
    all_words = " ".join(VOCABULARY)
    texts = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, f"{long_text} École"),
        (5, "école\0KA_lo 東京"),
    ]
    texts += [(6, "ka ka")] * 2
    items = [
        (1, all_words),
        (2, "ÉCOLE"),
        (3, None),
        (4, ""),
        (5, "unheard"),
        (6, "東京 lo lo"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*texts, (None, "ka")]), "score", "terms", "item_id"
    )
    items_df = make_df(
        spark, [*items, items[0], (2, "école"), (None, "ka")], ITEM_SCHEMA
    )
    ranked_df = rank_documents(
        docs, with_conflicting_columns(items_df, "doc_id", "rank")
    )
    assert rows(ranked_df) == brute_force_bm25(texts, items, 50)


@pytest.mark.parametrize(
    "texts, items", [([], "a"), ("a", []), ([None], "a"), ("a", "?")]
)
def test_inputs_without_rows_or_terms_return_no_results(spark, texts, items):
    ranked_df = rank_documents(
        make_documents_df(spark, texts), make_df(spark, enumerate(items), ITEM_SCHEMA)
    )
    assert (
        ranked_df.columns == ["item_id", "rank", "doc_id", "score"]
        and rows(ranked_df) == []
    )


def test_scores_are_exact_beyond_double_precision():
    n_terms, weight, impact = 300_001, 43_001, 999_999
    terms = np.arange(n_terms)
    tile = lexical_search._ItemTile(np.array([1]), terms, np.full((1, n_terms), weight))
    postings = lexical_search._Postings(
        np.array([1]), terms, 0 * terms, np.full(n_terms, impact)
    )
    scorer = lexical_search._Bm25Scorer([tile], terms_at_a_time(weight), 1, 1, Bm25())
    assert scorer.scores(tile, postings).item() == n_terms * weight * impact > 2**53
    assert terms_at_a_time(10**9) == 9


@settings(deadline=None)
@given(st.lists(st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 5)), min_size=1)))
def test_top_k_keeps_highest_scores_across_tiles(tiles):
    top_k = lexical_search._TopKDocuments(1, 3)
    for scores, doc_ids in map(np.transpose, tiles):
        top_k.admit(scores[None], doc_ids)
    actual = [
        (-score, doc_id)
        for score, doc_id in zip(*top_k.scores, *top_k.doc_ids)
        if score
    ]
    assert (
        actual
        == sorted((-score, doc_id) for score, doc_id in sum(tiles, []) if score)[:3]
    )
