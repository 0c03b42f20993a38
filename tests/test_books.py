"""Tests for book extraction, sound correspondences between books, and point-in-time queries."""

from datetime import datetime

import pytest

from rimeforge.cli import main
from rimeforge.errors import ConstraintError, NotPublishedError
from rimeforge.plans import edits, extraction
from rimeforge.plans.correspondences import compute_sound_correspondences
from rimeforge.plans.moments import get_syllables_at_moments
from rimeforge.sources.datasets import publish_existing_tables, read_table, read_tables
from rimeforge.sources.releases import is_published, open_release
from tests.awkward_data import START
from tests.support import make_df, rows, table


@pytest.fixture(scope="module")
def collection(spark, awkward_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("collection"))
    return publish_existing_tables(spark, awkward_dir, ("syllables", "headwords"), root)


@pytest.fixture(scope="module")
def books(spark, collection, awkward_dir, tmp_path_factory):
    book_entries_df = read_table(spark, awkward_dir, "book_entries")
    return extraction.extract_books(
        collection, book_entries_df, str(tmp_path_factory.mktemp("books"))
    )


def test_each_entry_is_extracted_or_excluded_exactly_once(collection, books):
    extracted_ids = rows(books.table("book_headwords"), "source_headword_id")
    unextracted_df = books.table("unextracted_headwords")
    source_ids = rows(collection.table("headwords"), "headword_id")
    assert sorted(extracted_ids + rows(unextracted_df, "headword_id")) == source_ids
    assert rows(unextracted_df.select("reason").distinct()) == [
        ("no_book",),
        ("orphan",),
    ]
    assert books.table("book_syllables").filter("syllable_id = 17").count() == 5


def test_single_book_matches_full_extraction_and_is_standalone_release(
    spark, collection, books, awkward_dir, target
):
    assert (
        main(["extract-books", collection.root, awkward_dir, target, "--book", "3"])
        == 0
    )
    book_release = open_release(spark, target)
    expected_df = extraction.get_extracted_entries(books).filter("book_id = 3")
    assert (
        rows(extraction.get_extracted_entries(book_release)) == rows(expected_df) != []
    )

    relations = extraction.register_book(books, 3, native_names=True)
    for name in ("syllables", "headwords"):
        assert rows(relations[name]) == rows(book_release.table(name))
    headword_ids = rows(spark.sql("SELECT `字頭號` FROM `字頭全`"))
    assert headword_ids == [(i + 1,) for i in range(expected_df.count())]
    with pytest.raises(NotPublishedError, match="no book 9"):
        extraction.get_book_relations(books, 9)


def test_extracts_selected_entries_into_dictionary(spark, golden_release, target):
    assert (
        main(["extract-entries", golden_release.root, target, "9", "4", "2", "2", "77"])
        == 0
    )
    book = open_release(spark, target)
    assert rows(book.table("headwords")) == [
        (1, 1, "東", "east"),
        (2, 8, "換", "exchange"),
    ]
    assert rows(book.table("syllables"), "syllable_id") == [(1,), (8,)]
    assert rows(book.table("unextracted_headwords"), "headword_id", "reason") == [
        (4, "orphan")
    ]


def test_rejects_entry_listed_in_two_books(spark, golden_release, target):
    duplicates_df = table(spark, "book_entries", [(1, 1), (1, 2)])
    with pytest.raises(ConstraintError, match="listed twice"):
        extraction.extract_books(golden_release, duplicates_df, target)
    assert not is_published(spark, target)


def test_merger_becomes_split_when_base_book_is_swapped(spark):
    syllables = [
        (key, "端", None, 1, None, rhyme, "平", None, None)
        for key, rhyme in enumerate("東冬")
    ]
    entries = [(1, 0, "甲"), (1, 1, "乙"), (1, 0, "丙"), (1, 1, "丙")]
    entries += [(2, 0, "甲"), (2, 0, "乙"), (2, 0, "乙"), (2, 0, "丙")]
    tables = (
        table(spark, "syllables", syllables),
        table(
            spark, "headwords", [(i, *entry[1:], "") for i, entry in enumerate(entries)]
        ),
        table(
            spark, "book_entries", [(i, entry[0]) for i, entry in enumerate(entries)]
        ),
    )
    merger, split = (
        rows(
            compute_sound_correspondences(*tables, base_book)
            .filter("feature = 'rhyme'")
            .drop("feature")
        )
        for base_book in (None, 2)
    )
    assert merger == [(2, "冬", "東", 1, 1.0), (2, "東", "東", 1, 1.0)]
    assert split == [(1, "東", "冬", 1, 0.5), (1, "東", "東", 1, 0.5)]


def test_versions_match_as_of_snapshot_at_each_timestamp(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, "syllables", "syllable_edits")
    timestamps = [
        datetime(2000, 1, 1),
        START,
        START.replace(microsecond=1),
        datetime(2030, 1, 1),
    ]
    timestamps_df = make_df(
        spark, [(ts,) for ts in [*timestamps, START, None]], "cited timestamp_ntz"
    )
    versions = rows(get_syllables_at_moments(*tables, timestamps_df))
    for ts in timestamps:
        snapshot = [
            version[:-3] for version in versions if version[-3] <= ts <= version[-2]
        ]
        assert snapshot == rows(edits.get_syllables_as_of(*tables, ts))
    for *_, first_ts, last_ts, n_timestamps in versions:
        assert (
            timestamps.index(last_ts) - timestamps.index(first_ts) + 1 == n_timestamps
        )
