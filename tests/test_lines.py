"""Tests for validating and parsing input lines. The malformed lines are synthetic."""

from rimeforge.plans import lines
from tests.support import delivery, rows

EXPECTED_SYLLABLE_REASONS = {
    "1,端,,一,,東,平": "field_count",
    "2,端,,一,,東,平,德紅,": "field_count",
    "": "field_count",
    "x,端,,一,,東,平,德紅": "key",
    "3.0,端,,一,,東,平,德紅": "key",
    "1_000,端,,一,,東,平,德紅": "key",
    "４,端,,一,,東,平,德紅": "key",
    "9223372036854775808,端,,一,,東,平,德紅": "key",
    "7,,,一,,東,平,德紅": "field",
    "7,端,中,一,,東,平,德紅": "field",
    "7,端, ,一,,東,平,德紅": "field",
    "7,端,,一,a,東,平,德紅": "field",
    "7,端,,,,東,平,德紅": "field",
    "7,端,,〇,,東,平,德紅": "field",
    "7,端,,〇一,,東,平,德紅": "field",
    "7,端,,五,,東,平,德紅": "field",
    "7,端,,一三,,東,平,德紅": "field",
    "7,端,,一,,東冬,平,德紅": "field",
    "7,端,,一,,東,平,德": "field",
    "+007,端,,一,,東,平,德紅": None,
    " 7\t,端,,一,,東,平,德紅": "repeated_key",
    "-9223372036854775808,端,,一,,東,平,德紅": None,
    "10,端,,一,,東,,德紅": None,
    "11,端,,一,,東,平聲,德紅": None,
    "12,群,,三,,真,平,德紅": None,
}


def test_syllable_lines_get_first_matching_rejection_reason(spark):
    validated = lines.screen_syllable_delivery(
        delivery(spark, {"f": list(EXPECTED_SYLLABLE_REASONS)})
    )
    marked = lines.mark_duplicate_keys(
        validated, lines.get_first_line_per_key(validated)
    )
    assert dict(rows(marked, "line_text", "reason")) == EXPECTED_SYLLABLE_REASONS


def test_parses_syllable_fields_into_typed_columns(spark):
    raw_lines = [
        "1,端,,二三,,東,平,德紅切",
        "2,端,合,四,B,東,平,𠀀紅",
        "3,端,開,一,A,東,平,",
    ]
    parsed = lines.get_accepted_lines(
        lines.screen_syllable_delivery(delivery(spark, {"f": raw_lines}))
    )
    columns = (
        "syllable_id rounding division_no chongniu upper_speller lower_speller".split()
    )
    assert rows(parsed, *columns) == [
        (1, None, 2, None, "德", "紅"),
        (2, "合", 4, "B", "𠀀", "紅"),
        (3, "開", 1, "A", None, None),
    ]


def test_files_are_ordered_by_code_point(spark):
    files = {name: [f"1,端,,一,,東,{name},"] for name in ("a-9", "a-10", "Z")}
    validated = lines.screen_syllable_delivery(delivery(spark, files))
    assert rows(lines.get_first_line_per_key(validated), "tone", "n_lines") == [
        ("Z", 3)
    ]


def test_headword_lines_preserve_raw_text(spark):
    raw_lines = ["1,,", '2, 東,"a" ', '3,東,"a,b"', "", "id,headword,gloss"]
    validated = lines.screen_headword_delivery(delivery(spark, {"f": raw_lines}))
    assert rows(lines.get_accepted_lines(validated), "headword", "gloss") == [
        ("", ""),
        (" 東", '"a" '),
    ]
    assert rows(lines.get_quarantined_lines(validated)) == [
        ("f", 4, "field_count", '3,東,"a,b"'),
        ("f", 5, "field_count", ""),
        ("f", 6, "key", "id,headword,gloss"),
    ]


def test_fingerprint_depends_on_line_order_but_not_partitioning(spark):
    original = delivery(spark, {"f": ["a", "b"]})
    swapped = delivery(spark, {"f": ["b", "a"]})
    assert lines.fingerprint(original) == lines.fingerprint(original.repartition(3))
    assert lines.fingerprint(original) != lines.fingerprint(swapped)
