"""Data skew tests on synthetic entries: no single task processes all rows of a hot headword."""

import pytest

from rimeforge.operators import ordering
from rimeforge.plans import entries
from rimeforge.plans.readings import filter_polyphones
from rimeforge.settings import configured
from tests.support import max_task_shuffle_rows, max_partition_fraction, rows, table

N_ROWS = 6000


def test_ranking_distributes_hot_headword_across_tasks(spark, as_if_large):
    syllables = spark.range(N_ROWS).selectExpr(
        "id AS syllable_id",
        "'端' AS initial",
        "string(NULL) AS rounding",
        "1 AS division_no",
        "string(NULL) AS chongniu",
        "'東' AS rhyme",
        "string(id) AS tone",
    )
    headwords = spark.range(N_ROWS + 1).selectExpr(
        "id AS headword_id",
        f"least(id, {N_ROWS - 1}) AS syllable_id",
        "'□' AS headword",
    )
    actual = []

    def rank_readings():
        actual.extend(rows(entries.find_polyphonic_headwords(headwords, syllables)))

    assert max_task_shuffle_rows(spark, rank_readings) < N_ROWS / 2
    single_entry_readings = [
        ("□", f"端一東{i}", N_ROWS, 1, i + 2) for i in range(N_ROWS - 1)
    ]
    assert actual == sorted(
        [("□", f"端一東{N_ROWS - 1}", N_ROWS, 2, 1), *single_entry_readings]
    )


def test_filter_polyphones_distributes_hot_headword_across_partitions(
    spark, as_if_large
):
    readings = spark.range(N_ROWS).selectExpr(
        "IF(id % 3 = 0, '□', string(id)) AS headword", "id"
    )
    assert rows(filter_polyphones(readings)) == [("□", i) for i in range(0, N_ROWS, 3)]
    assert max_partition_fraction(filter_polyphones(readings)) < 1 / 3


@pytest.fixture
def many_short_slices(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_SERIALS_PER_SLICE", 16)
    with configured(spark, {"spark.sql.shuffle.partitions": "12"}):
        yield
