"""Tests for building a release and its views from text files."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rimeforge.errors import ConstraintError, NotPublishedError, TargetExistsError
from rimeforge.plans import loading, publishing, renumbering, views
from rimeforge.queries.build import publish_release
from rimeforge.schemas import HEADWORDS, SYLLABLES
from rimeforge.sources.datasets import read_table, read_tables
from rimeforge.sources.releases import is_published, open_release
from tests import golden
from tests.awkward_data import write_tables
from tests.support import delivery, fail_on_read, rows, table

SYLLABLE_ROW = (1, "端", None, 1, None, "東", "平", "德", "紅")
ENTRY_ROW = (1, 1, "東", "east")


@pytest.fixture
def dirty(spark):
    """Return the golden input lines plus three synthetic invalid lines."""
    return (
        delivery(spark, {"s": [*golden.SYLLABLE_LINES, "01,透,,一,,東,平,", ""]}),
        delivery(spark, {"h": ["x,東,east", *golden.HEADWORD_LINES]}),
    )


def test_builds_expected_views_from_text_files(golden_release):
    relations = views.register_release(golden_release)
    assert (relations["syllables"].schema, relations["headwords"].schema) == (
        SYLLABLES,
        HEADWORDS,
    )
    assert (
        rows(relations["syllables_full"], *golden.SYLLABLE_COLUMNS)
        == golden.SYLLABLES_FULL
    )
    assert (
        rows(relations["headwords_full"], *golden.HEADWORD_COLUMNS)
        == golden.HEADWORDS_FULL
    )
    assert rows(relations["headwords"])[3] == (4, 99, "孤", "orphan")


def test_invalid_lines_are_quarantined_without_consuming_ids(
    spark, golden_release, dirty, target
):
    release = loading.build_release(spark, *dirty, target)
    for name in ("syllables", "headwords"):
        assert rows(release.table(name)) == rows(golden_release.table(name))
    assert rows(release.table("rejected_syllable_lines")) == [
        ("s", 12, "repeated_key", "01,透,,一,,東,平,"),
        ("s", 13, "field_count", ""),
    ]
    assert rows(release.table("rejected_headword_lines")) == [
        ("h", 2, "key", "x,東,east")
    ]


@pytest.mark.parametrize(
    ("load", "which"), [(loading.load_syllables, 0), (loading.load_headwords, 1)]
)
def test_strict_load_requires_valid_source_and_rejects_reload(
    spark, tmp_path, dirty, target, load, which
):
    with pytest.raises(ConstraintError, match="line_no"):
        load(spark, dirty[which], target, strict=True)
    assert not is_published(spark, target)

    source_dir = golden.write_source_files(tmp_path)[which]
    release = load(spark, source_dir, target, strict=True)
    assert release.table(("syllables", "headwords")[which]).count() == 10
    with pytest.raises(TargetExistsError):
        load(spark, source_dir, target)


def test_build_resumes_after_failure_between_tables(
    spark, golden_release, dirty, target
):
    with pytest.raises(Exception, match="on purpose"):
        loading.build_release(spark, dirty[0], fail_on_read(dirty[1]), target)
    with pytest.raises(NotPublishedError):
        open_release(spark, target)
    (staged_path,) = Path(target).glob("tables/syllable_sources-*")

    release = loading.build_release(spark, *dirty, target)

    assert release.paths("syllables") == [f"file:{staged_path}"]
    assert rows(publishing.reconcile_keys(release)) == rows(
        publishing.reconcile_keys(golden_release)
    )
    assert release.table("rejected_syllable_lines").count() == 2


def test_restart_with_different_input_does_not_reuse_staged_table(spark, dirty, target):
    loading.stage_syllables(
        spark, delivery(spark, {"s": ["77,端,,一,,東,平,"]}), target
    )
    assert loading.build_release(spark, *dirty, target).table("syllables").count() == 10


@pytest.mark.parametrize(
    ("syllables", "headwords", "complaint"),
    [
        (
            [SYLLABLE_ROW] * 2,
            [ENTRY_ROW],
            "syllables.syllable_id breaks primary_key in 2 rows",
        ),
        (
            [(1, "端", "中", 1, None, "東", "平", None, None)],
            [],
            "syllables.rounding breaks domain",
        ),
        ([SYLLABLE_ROW], [ENTRY_ROW] * 2, "headwords.headword_id breaks primary_key"),
        ([SYLLABLE_ROW], [(1, 1, "東", None)], "headwords.gloss breaks not_null"),
    ],
)
def test_constraint_violations_fail_before_writing(
    spark, target, syllables, headwords, complaint
):
    tables = table(spark, "syllables", syllables), table(spark, "headwords", headwords)
    with pytest.raises(ConstraintError, match=complaint):
        publishing.publish_dataset(*tables, target)
    assert not Path(target).exists()


def test_rejected_release_returns_empty_summary(spark, tmp_path, golden_release):
    summary_df = publish_release(
        spark, write_tables(tmp_path, {"syllables": [SYLLABLE_ROW] * 2})
    )
    assert summary_df.collect() == []
    assert summary_df.dtypes == publish_release(spark, golden_release.root).dtypes


def test_renumbering_preserves_referential_integrity(release, target):
    tables = release.table("syllables"), release.table("headwords")
    renumbered = renumbering.renumber_in_sound_order(*tables, target)
    new_to_old_id = dict(
        rows(renumbered.table("renumbered_syllables"), "new_syllable_id", "syllable_id")
    )
    assert new_to_old_id == dict(enumerate([1, 2, 3, 10, 4, 5, 6, 9, 7, 8], 1))
    entries = rows(renumbered.table("renumbered_headwords"))
    assert [entry[2] for entry in entries] == [2, 3, 10, 1, 5, 6, 7, 8, 9, 4]
    assert [new_to_old_id.get(entry[1], 99) for entry in entries] == [
        entry[3] for entry in entries
    ]


def test_published_files_have_sorted_disjoint_key_ranges(
    spark, as_if_large, sample_dir, tmp_path
):
    lines = read_tables(spark, sample_dir, "syllable_lines", "headword_lines")
    tables = read_tables(spark, sample_dir, "syllables", "headwords")
    tables = [df.repartition(4) for df in tables]
    for release in (
        loading.build_release(spark, *lines, str(tmp_path / "built")),
        publishing.publish_dataset(*tables, str(tmp_path / "published")),
    ):
        for name, key in (("syllables", "syllable_id"), ("headwords", "headword_id")):
            paths = release.table(name).inputFiles()
            keys_per_file = sorted(
                pq.read_table(path)[key].to_pylist() for path in paths
            )
            assert len(keys_per_file) > 1 and all(
                a < b for a, b in pairwise(sum(keys_per_file, []))
            )
