"""Tests for write validation, stored views, key lookups, exports and merges."""

from pathlib import Path

import pytest

from rimeforge.errors import WriteRejectedError, TargetExistsError
from rimeforge.plans import deliveries, edits, exporting, fetching, merging, views
from rimeforge.plans.view_definitions import VIEWS, get_view_definitions, with_views
from rimeforge.session import new_isolated_session
from rimeforge.settings import configured
from rimeforge.sources.datasets import read_table
from rimeforge.sources.releases import open_release
from tests import golden
from tests.support import delivery, get_physical_plan, rows, table, make_upsert_row


def test_invalid_write_is_rejected_with_first_failed_check(spark, release):
    syllables = release.table("syllables")
    invalid_duplicates_df = syllables.union(syllables.replace("東", "東冬"))
    null_tone_df = table(
        spark, "syllable_edits", [make_upsert_row(1, day=1, key=1, tone=None)]
    )
    for expected_reason, write_fn, *args in (
        (
            "schema",
            deliveries.rewrite_table,
            "syllables",
            invalid_duplicates_df.drop("tone"),
        ),
        ("key", deliveries.rewrite_table, "syllables", invalid_duplicates_df),
        ("rule", edits.apply_edits, null_tone_df, False),
    ):
        with pytest.raises(WriteRejectedError) as exc_info:
            write_fn(release, *args)
        assert exc_info.value.ground == expected_reason
    assert open_release(spark, release.root).version == release.version


def test_insert_rejects_existing_keys_and_records_invalid_lines(spark, release):
    lines = delivery(spark, {"f": ["11,透,,一,,東,上,", "3,"]})
    new_release = deliveries.insert_syllables(release, lines)
    assert new_release.table("syllables").count() == 11
    assert rows(
        new_release.table("rejected_syllable_lines"), "line_text", "version_no"
    ) == [("3,", 2)]
    with pytest.raises(WriteRejectedError, match="such as key 11"):
        deliveries.insert_syllables(new_release, lines)


def test_stored_view_definitions_match_built_in_views(spark, sample_dir):
    tables = {
        name: read_table(spark, sample_dir, name) for name in ("syllables", "headwords")
    }
    stored = with_views(tables, get_view_definitions())
    built_in = views.build_relations(**tables)
    for name in get_view_definitions():
        assert stored[name].dtypes == built_in[name].dtypes
        assert rows(stored[name]) == rows(built_in[name])


def test_new_session_fetches_by_key_using_only_release_path(spark, golden_release):
    reader_session = new_isolated_session(spark)
    release = open_release(reader_session, golden_release.root)
    assert release.notes[VIEWS] == get_view_definitions()
    views.register_release(release)
    assert reader_session.table("headwords_full").count() == len(golden.HEADWORDS_FULL)

    fetched_df = fetching.fetch_syllables(release, [2, 6, 99, 2, None])
    assert rows(fetched_df, "syllable_id", "found", "description", "headword") == [
        (2, True, "定一東平", "同"),
        (6, True, "見合二麻上", None),
        (99, False, None, None),
    ]
    entry_df = fetching.fetch_entries(release, [5])
    assert rows(entry_df, "headword", "description") == [("奇", "羣開三B支平")]
    with configured(reader_session, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(headword_id,5)" in get_physical_plan(entry_df)
        assert "EqualTo(syllable_id,2)" in get_physical_plan(
            fetching.fetch_syllables(release, [2])
        )


def test_concatenated_export_parts_match_source_files(
    spark, as_if_large, release, target
):
    partial_spelling_df = table(
        spark, "syllables", [(0, "端", None, 1, None, "東", "平", "德", None)]
    )
    syllables = release.table("syllables").union(partial_spelling_df)
    headwords = release.table("headwords").union(
        table(spark, "headwords", [(0, 1, "東", "a\rb")])
    )
    exporting.export_source_files(syllables, headwords, target)
    for entity, lines, problem in (
        ("syllable", golden.SYLLABLE_LINES, "half_spelling"),
        ("headword", golden.HEADWORD_LINES, "separator"),
    ):
        part_files = sorted(Path(target, f"{entity}_file").glob("part-*"))
        assert len(part_files) > 1
        assert b"".join(map(Path.read_bytes, part_files)).decode().split("\n")[1:] == [
            *lines,
            "",
        ]
        assert rows(
            spark.read.parquet(f"{target}/unexported_{entity}s"), "problem"
        ) == [(problem,)]
    with pytest.raises(TargetExistsError):
        exporting.export_source_files(syllables, headwords, target)


def test_each_entry_is_merged_or_rejected_exactly_once(spark, target):
    pronunciation = ("端", None, 1, None, "東", "平")
    syllables = table(
        spark,
        "syllables",
        [(1, *pronunciation, None, None), (2, *pronunciation, "德", "紅")],
    )
    glosses = ["上同", "repeated", "repeated", "repeated", "shared", "shared"]
    entries = [(i, 2 - i % 2, "東", gloss) for i, gloss in enumerate(glosses)]
    headwords = table(
        spark, "headwords", [*entries, (6, 1, "", "blank"), (7, 9, "孤", "")]
    )
    books = table(spark, "book_entries", [(1, 1), (2, 1), (3, 1), (4, 1), (5, 2)])
    merged = merging.merge_books(syllables, headwords, books, target)
    assert rows(merged.table("syllables")) == [(1, *pronunciation, None, None)]
    assert rows(merged.table("merged_headwords")) == [(0, 1, "東", "shared", 6, 2)]
    assert rows(merged.table("syllable_concordance")) == [(1, 1), (2, 1)]
    assert rows(merged.table("headword_concordance")) == [(i, 0) for i in range(6)]
    unmerged_rows = rows(merged.table("unmerged_headwords"), "headword_id", "reason")
    assert unmerged_rows == [(6, "empty_headword"), (7, "orphan")]
