import math
import random
import re
from itertools import pairwise

import numpy as np
import pytest

from rimeforge.llm import quality, queries
from rimeforge.llm.tables import read_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    column,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, rows

LABEL_SCHEMA = "doc_id bigint, label int"
PAIR_SCHEMA = "winner_id bigint, loser_id bigint"


def generate_texts(seed, n_good, n_bad):
    """Return clean texts followed by synthetic bad ones (all caps, repeated words or symbols)."""
    rng = random.Random(seed)
    corruptions = (
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w} {w} {w} {w}",
        lambda w: f"{w}###",
    )
    clean = [random_text(rng, rng.randrange(20, 300)) for _ in range(n_good + n_bad)]
    corrupted = [
        " ".join(map(corruptions[i % 3], text.split()))
        for i, text in enumerate(clean[n_good:])
    ]
    return clean[:n_good] + corrupted


@pytest.fixture(scope="module")
def ranker(spark):
    labels = make_df(spark, [(i, int(i < 90)) for i in range(120)], LABEL_SCHEMA)
    preferences = quality.preferences_from_labels(labels)
    return quality.fit_ranker(
        make_documents_df(spark, generate_texts(1, 90, 30)), preferences
    )


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.quality_scores(spark, data_dir)
    assert scored_df.count() == read_table(spark, data_dir, "documents").count()
    assert scored_df.filter(
        "NOT score BETWEEN 0 AND 1 OR predicted != int(score >= 0.7)"
    ).isEmpty()
    held_out_df = scored_df.filter("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.03


@pytest.mark.parametrize("n_good, n_bad", [(40, 0), (30, 10), (10, 30), (0, 20)])
def test_default_quantile_adapts_to_low_quality_fraction(spark, ranker, n_good, n_bad):
    filtered_df = quality.filter_by_quality(
        make_documents_df(spark, generate_texts(2, n_good, n_bad)), ranker
    )
    assert column(filtered_df, "doc_id") == list(range(n_good))


def test_explicit_quantile_rejects_lowest_strengths(spark):
    scored_df = make_df(
        spark, [(i, i / 4) for i in range(100)], "doc_id bigint, strength double"
    )
    for quantile in (0, 0.25, 1):
        predictions_df = quality.add_quality_prediction(
            scored_df, quality.quantile_cutoff(scored_df, quantile)
        )
        assert column(predictions_df, "good") == [
            i >= 100 * quantile for i in range(100)
        ]


def test_ties_and_duplicate_rows_get_same_prediction(spark):
    scored_df = make_df(
        spark, [(1, 1.0), *[(2, 2.0)] * 8, (3, 3.0)], "doc_id bigint, strength double"
    )
    predictions_df = quality.add_quality_prediction(
        scored_df, quality.quantile_cutoff(scored_df, 0.3)
    )
    assert column(predictions_df, "good") == [False] + [True] * 9


def test_ranking_follows_preference_pairs(spark):
    docs = make_documents_df(spark, generate_texts(3, 20, 20))
    noisy_pairs = [(None, 1), (5, 999), (0, 20), (20, 0), (20, 0)]
    inverted_pairs_df = make_df(
        spark, [(20 + i, i) for i in range(20)] + noisy_pairs, PAIR_SCHEMA
    )
    strengths = column(
        quality.add_strength(docs, quality.fit_ranker(docs, inverted_pairs_df)),
        "strength",
    )
    assert max(strengths[:20]) < min(strengths[20:])


def test_fit_recovers_known_weights():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.standard_normal((20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ weights))
    winner_minus_loser = np.where(first_wins[:, None], differences, -differences)
    assert quality._minimise_logistic_loss(winner_minus_loser, 1.0) == pytest.approx(
        weights, abs=0.1
    )


def test_invalid_and_conflicting_labels_produce_no_pairs(spark):
    data = [(1, 1), (1, 1), (2, 0), (3, None), (None, 0), (4, 0), (4, 1), (5, 7)]
    assert set(
        rows(quality.preferences_from_labels(make_df(spark, data, LABEL_SCHEMA)))
    ) == {(1, 2)}


def test_texts_without_words_rank_lowest_and_long_texts_are_not_truncated(
    spark, ranker
):
    clean_prefix = random_text(random.Random(4), 2000)
    docs = make_documents_df(
        spark, [None, "", " ?! ", clean_prefix, clean_prefix + " SPAM!!" * 300_000]
    )
    scored_df = quality.add_strength(docs, ranker)
    assert column(scored_df, "strength")[:3] == [-100] * 3
    assert column(quality.add_quality_prediction(scored_df, 0), "good") == [
        False,
        False,
        False,
        True,
        False,
    ]
    assert "Exchange" not in get_physical_plan(scored_df)


def test_preserves_conflicting_columns_and_null_ids(spark, ranker):
    column_names = ("strength", "score", "good")
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in generate_texts(5, 3, 0)]),
        *column_names,
    )
    assert_conflicting_columns_preserved(
        quality.filter_by_quality(docs, ranker), *column_names
    )


def test_handles_empty_inputs(spark):
    empty_df = make_documents_df(spark, [])
    empty_pairs_df = quality.preferences_from_labels(make_df(spark, [], LABEL_SCHEMA))
    untrained_ranker = quality.fit_ranker(empty_df, empty_pairs_df)
    assert rows(quality.filter_by_quality(empty_df, untrained_ranker)) == []
    filtered_df = quality.filter_by_quality(
        make_documents_df(spark, ["a b", "", "X!!"]), untrained_ranker
    )
    assert column(filtered_df, "doc_id") == [0, 2]


def reference_features(text):
    terminated_text = f"{text}\n"
    words = re.findall("[a-z0-9]+", text.lower())
    trigrams = list(zip(words, words[1:], words[2:]))
    char_classes = ["[a-z]", "[A-Z]", "[0-9]", " ", "\n", "[.,]", "[!#]"]
    ratios = [
        *(
            len(re.findall(pattern, terminated_text)) / len(terminated_text)
            for pattern in char_classes
        ),
        sum(len(word) <= 3 for word in words) / len(words),
        sum(a == b for a, b in pairwise(words)) / len(words),
        1 - len(set(words)) / len(words),
        1 - len(set(trigrams)) / len(trigrams),
    ]
    lengths = [sum(map(len, words)) / len(words), len(words)]
    return [*map(math.sqrt, ratios), *map(math.log1p, lengths)]


def test_strengths_and_quantile_filter_match_reference(spark):
    texts = [
        f"{text}, {i}.\nThe end" for i, text in enumerate(generate_texts(9, 40, 20))
    ]
    weights = np.random.default_rng(9).standard_normal(len(quality.FEATURES)) * 5
    expected = [weights @ reference_features(text) + 1 for text in texts]
    docs = make_documents_df(spark, texts)
    ranker = quality.Ranker(weights, 1)
    assert column(quality.add_strength(docs, ranker), "strength") == pytest.approx(
        expected
    )
    expected_ids = sorted(np.argsort(expected)[15:].tolist())
    assert rows(quality.filter_by_quality(docs, ranker, 0.25), "doc_id") == list(
        zip(expected_ids)
    )
