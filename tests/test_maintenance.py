"""Tests for applying deliveries and edits to a published release."""

from datetime import datetime

import pytest

from rimeforge.errors import StaleViewError
from rimeforge.plans import deliveries, edits, loading, stored_view, views
from rimeforge.schemas import SYLLABLES
from rimeforge.sources.releases import Draft, open_release
from tests.support import delete, delivery, rows, table, make_upsert_row


def get_tones_by_syllable(release):
    return dict(rows(release.table("syllables"), "syllable_id", "tone"))


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, release):
    lines = delivery(
        spark,
        {"f": ["1,端,,一,,東,平,德紅", "2,定,,一,,東,平,", "11,透,,一,,東,上,", "3,"]},
    )
    upserted = deliveries.upsert_syllables(release, lines)
    outcomes = dict(rows(upserted.table("merged_syllables"), "syllable_id", "outcome"))
    assert [outcomes[key] for key in (1, 2, 11, 3)] == [
        "unchanged",
        "updated",
        "inserted",
        "kept",
    ]
    assert rows(upserted.table("syllables"))[1] == (
        2,
        "定",
        None,
        1,
        None,
        "東",
        "平",
        None,
        None,
    )
    assert rows(upserted.table("rejected_syllable_lines"), "line_text") == [("3,",)]

    retried = deliveries.upsert_syllables(upserted, lines)
    assert retried.table("syllables").schema == SYLLABLES
    assert rows(retried.table("syllables")) == rows(upserted.table("syllables"))
    assert release.table("syllables").count() == 10


def test_append_continues_id_sequence_and_is_idempotent(spark, release):
    first = delivery(spark, {"a": ["1,東,east", "", "5,,"]})
    second = delivery(spark, {"b": ["5,,"]})
    latest = release
    for lines in (first, first, second, first):
        latest = deliveries.append_headwords(open_release(spark, release.root), lines)
    appended_rows = [(11, 1, "東", "east"), (12, 5, "", ""), (13, 5, "", "")]
    assert (
        rows(latest.table("headwords"))
        == rows(release.table("headwords")) + appended_rows
    )
    assert latest.paths("headwords")[0] == release.paths("headwords")[0]
    assert (
        open_release(spark, release.root, 2).table("rejected_headword_lines").count()
        == 1
    )

    compacted = deliveries.compact_release(latest)
    assert len(compacted.table("headwords").inputFiles()) == 1
    assert rows(compacted.table("headwords")) == rows(latest.table("headwords"))


def test_append_is_atomic_when_publish_fails(spark, release, monkeypatch):
    lines = delivery(spark, {"a": ["1,凍,freeze"]})
    with monkeypatch.context() as patch:
        patch.setattr(Draft, "publish", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deliveries.append_headwords(release, lines)
    assert open_release(spark, release.root).table("headwords").count() == 10
    assert deliveries.append_headwords(release, lines).table("headwords").count() == 11


def test_late_and_replayed_edits_do_not_change_result(spark, release):
    newer = [
        delete(1, day=5, key=1),
        make_upsert_row(2, day=5, key=2, tone="去"),
        make_upsert_row(3, 5, 50, "入"),
    ]
    older = [
        make_upsert_row(4, day=4, key=1, tone="上"),
        delete(5, day=4, key=2),
        make_upsert_row(0, 5, 50, "上"),
    ]
    expected = {**get_tones_by_syllable(release), 2: "去", 50: "入"}
    del expected[1]
    for batch in (newer, older, newer + older):
        release = edits.apply_edits(release, table(spark, "syllable_edits", batch))
        assert get_tones_by_syllable(release) == expected
    last_edits = release.table("edited_syllables").select("syllable_id", "last_edit_id")
    assert rows(last_edits.dropna()) == [(2, 2), (50, 3)]


def test_replayed_edit_does_not_overwrite_later_upsert(spark, release):
    batch = table(
        spark, "syllable_edits", [make_upsert_row(1, day=1, key=1, tone="上")]
    )
    release = edits.apply_edits(release, batch)
    release = deliveries.upsert_syllables(
        release, delivery(spark, {"f": ["1,端,,一,,東,去,"]})
    )
    assert get_tones_by_syllable(edits.apply_edits(release, batch))[1] == "去"


def test_invalid_edits_are_quarantined_once_with_reason(spark, release):
    batch = [make_upsert_row(1, 1, 1, None)] * 2 + [
        delete(2, 1, None),
        make_upsert_row(3, 1, 1, "上", rhyme="東冬"),
    ]
    edited = edits.apply_edits(release, table(spark, "syllable_edits", batch))
    assert rows(edited.table("syllables")) == rows(release.table("syllables"))
    assert rows(edited.table("rejected_edits"), "edit_id", "reason") == [
        (1, "tone:not_null"),
        (2, "syllable_id:not_null"),
        (3, "rhyme:length"),
    ]


def test_syllable_history_supports_point_in_time_queries(spark, release):
    batch = [
        make_upsert_row(1, 3, 1, "上"),
        make_upsert_row(2, 3, 1, "去"),
        delete(3, 5, 1),
    ]
    edits_df = table(spark, "syllable_edits", batch)
    base_df = release.table("syllables").filter("syllable_id = 1")
    jan_3 = datetime(2024, 1, 3)
    jan_5 = datetime(2024, 1, 5)
    history = edits.build_syllable_history(base_df, edits_df)
    assert rows(history, "version_no", "valid_from", "valid_to", "description") == [
        (0, None, jan_3, "端一東平"),
        (1, jan_3, jan_3, "端一東上"),
        (2, jan_3, jan_5, "端一東去"),
        (3, jan_5, None, None),
    ]
    for as_of, expected in (
        (datetime(2024, 1, 2), [("平",)]),
        (jan_3, [("去",)]),
        (jan_5, []),
    ):
        assert (
            rows(edits.get_syllables_as_of(base_df, edits_df, as_of), "tone")
            == expected
        )


def test_view_refresh_matches_full_rebuild(spark, release):
    batch = [
        delete(1, 1, 2),
        make_upsert_row(2, 1, 99, "上"),
        make_upsert_row(3, 1, 3, "上"),
    ]
    release = stored_view.materialize_headwords_full(release)
    release = edits.apply_edits(release, table(spark, "syllable_edits", batch))
    upsert_lines = ["3,羣,開,三,B,支,平,渠羈", "7,章,開,三,,蒸,上,之庱"]
    release = deliveries.upsert_syllables(release, delivery(spark, {"f": upsert_lines}))

    release = stored_view.refresh_headwords_full(release)

    rebuilt = views.headwords_full(
        release.table("headwords"), release.table("syllables")
    )
    assert rows(release.table("stored_headwords_full")) == rows(rebuilt)
    assert rows(release.table("entry_changes")) == [
        (1, 2, "removed", "定一東平", None),
        (4, 99, "added", None, "端一東上"),
        (8, 7, "changed", "章開三蒸上", "章開三蒸上"),
    ]
    assert (
        stored_view.refresh_headwords_full(release).table("entry_changes").count() == 0
    )


def test_view_can_be_refreshed_repeatedly_after_compaction(spark, as_if_large, release):
    release = stored_view.materialize_headwords_full(release)
    for edit_id, tone in enumerate("去入"):
        batch = table(
            spark, "syllable_edits", [make_upsert_row(edit_id, day=1, key=3, tone=tone)]
        )
        release = deliveries.compact_release(edits.apply_edits(release, batch))
        release = stored_view.refresh_headwords_full(release)

        assert len(release.paths("stored_headwords_full")) == 1
        rebuilt = views.headwords_full(
            release.table("headwords"), release.table("syllables")
        )
        assert rows(release.table("stored_headwords_full")) == rows(rebuilt)


def test_rejected_rows_are_retained_and_not_duplicated_on_retry(spark, target):
    def make_delivery(text):
        return delivery(spark, {"f": [text]})

    release = loading.build_release(
        spark, make_delivery("a"), make_delivery("a"), target
    )
    for text in "bbc":
        release = deliveries.upsert_syllables(release, make_delivery(text))
        release = deliveries.append_headwords(release, make_delivery(text))
        invalid_edits = table(
            spark, "syllable_edits", [delete(ord(text), day=1, key=None)]
        )
        release = edits.apply_edits(release, invalid_edits)
    for name in ("rejected_syllable_lines", "rejected_headword_lines"):
        texts, delivery_ids = zip(
            *rows(release.table(name), "line_text", "delivery_id")
        )
        assert texts == ("a", "b", "c") and len(set(delivery_ids)) == 3
    assert rows(release.table("rejected_edits"), "edit_id") == [
        (ord("b"),),
        (ord("c"),),
    ]


def test_refresh_raises_if_view_is_missing_or_headwords_changed(spark, release):
    with pytest.raises(StaleViewError, match="no stored view"):
        stored_view.refresh_headwords_full(release)
    release = stored_view.materialize_headwords_full(release)
    release = deliveries.append_headwords(
        release, delivery(spark, {"a": ["1,凍,freeze"]})
    )
    with pytest.raises(StaleViewError, match="store the view again"):
        stored_view.refresh_headwords_full(release)
