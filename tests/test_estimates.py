"""Compare approximate and machine learning queries with exact results computed outside Spark."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from rimeforge.plans import clustering, prediction
from rimeforge.queries import entries, spellers
from rimeforge.settings import configured
from rimeforge.sources.datasets import read_table
from tests.support import connect_duckdb, rows, table


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def query_duckdb(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT rhyme, count(*), count(DISTINCT headword), count(DISTINCT gloss)
           FROM headwords JOIN syllables USING (syllable_id) GROUP BY ALL ORDER BY ALL""",
    )
    estimates = rows(entries.approx_distinct_headwords(spark, data_dir))
    for estimate, expected in zip(estimates, exact, strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_length_quantiles_are_within_rank_error(spark, data_dir):
    lengths = defaultdict(list)
    for name, line_no, text in query_duckdb(data_dir, "SELECT * FROM headword_lines"):
        if line_no > 1 and text.count(",") == 2:
            lengths[name].append(len(text.split(",")[2]))
    profiles = rows(entries.approx_gloss_length_quantiles(spark, data_dir))
    assert [profile[0] for profile in profiles] == sorted(lengths)
    for name, n, *estimates, max_length in profiles:
        ordered = sorted(lengths[name])
        assert (n, max_length, estimates) == (
            len(ordered),
            ordered[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank for rank, length in enumerate(ordered, 1) if length == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.002 * n + 1


@pytest.mark.parametrize("batch_rows", ["77", "100000"])
def test_finds_all_frequent_pairs_within_error_bound(spark, data_dir, batch_rows):
    texts = query_duckdb(data_dir, "SELECT gloss FROM headwords")
    exact = Counter(text[i : i + 2] for (text,) in texts for i in range(len(text) - 1))
    total = exact.total()
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual = rows(entries.approx_frequent_gloss_pairs(spark, data_dir))
    frequent = {pair for pair, n in exact.items() if n >= 0.001 * total}
    assert frequent and frequent <= {pair for pair, *_ in actual}
    for pair, estimate, n_total in actual:
        assert n_total == total
        assert exact[pair] >= 0.0005 * total
        assert 0 <= exact[pair] - estimate <= 0.0001 * total


def test_clustering_iterates_until_convergence(monkeypatch):
    sizes = iter([*range(1, 60), 59])

    def fake_measure(_, planes):
        return [clustering._Split(planes[0], [(next(sizes), np.ones(4))])]

    monkeypatch.setattr(clustering, "_measure", fake_measure)
    clustering._fit_two_means(None)
    assert next(sizes, None) is None


def within_cluster_sse(points, cluster_mask):
    clusters = (points[cluster_mask], points[~cluster_mask])
    return sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum()
        for cluster in clusters
        if len(cluster)
    )


def test_clustering_is_no_worse_than_single_division_splits(spark, data_dir):
    counts = defaultdict(lambda: np.zeros(4))
    for speller, division in query_duckdb(
        data_dir, "SELECT upper_speller, division_no FROM syllables"
    ):
        if speller is not None:
            counts[speller][division - 1] += 1
    actual = rows(spellers.cluster_upper_spellers(spark, data_dir))
    assert [row[:6] for row in actual] == sorted(
        (s, n.sum(), *n / n.sum()) for s, n in counts.items()
    )

    points = np.array([row[2:6] for row in actual])
    labels = np.array([row[6] for row in actual])
    assert labels[0] == 1 and set(labels) == {1, 2}
    baseline_sse = min(
        within_cluster_sse(points, feature > 0.5) for feature in points.T
    )
    assert within_cluster_sse(points, labels == 1) <= baseline_sse + 1e-9

    repartitioned = read_table(spark, data_dir, "syllables").repartition(5)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert rows(clustering.cluster_upper_spellers(repartitioned)) == actual


def make_syllable_row(key, initial="端", upper="德", division=1):
    return (key, initial, None, division, None, "東", "平", upper, "紅")


def test_spellers_with_identical_features_form_one_cluster(spark):
    syllables = table(
        spark,
        "syllables",
        [make_syllable_row(1, upper="德"), make_syllable_row(2, upper="都")],
    )
    assert rows(clustering.cluster_upper_spellers(syllables), "cluster_no") == [
        (1,),
        (1,),
    ]


def test_cross_validation_excludes_held_out_fold_from_training(spark, target):
    fold_0_rows = [make_syllable_row(key, "透") for key in (0, 5, -5)]
    syllables = table(
        spark,
        "syllables",
        [*fold_0_rows, make_syllable_row(-1, "定"), make_syllable_row(2, "來", "盧")],
    )
    release = prediction.cross_validate(syllables, target)
    assert rows(release.table("predictions"), "fold", "predicted_initial") == [
        *[(0, "定")] * 3,
        (2, "透"),
        (4, "透"),
    ]
    assert release.notes["accuracy"] == {"initial": 0.0, "rhyme": 1.0, "tone": 1.0}


def test_predictions_are_null_without_training_folds(spark):
    result = prediction.predict_held_out(
        table(spark, "syllables", [make_syllable_row(1), make_syllable_row(6)])
    )
    assert [row[-3:] for row in rows(result)] == [(None, None, None)] * 2
