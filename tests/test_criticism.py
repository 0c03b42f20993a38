"""Tests for edition comparison and suggested corrections, on synthetic differences and errors."""

import random

import pytest

from rimeforge import phonology
from rimeforge.plans import corrections
from rimeforge.schemas import FEATURES
from rimeforge.sources.datasets import read_tables
from tests import invented_books
from tests.golden import build_file_content
from tests.support import rows, table

STORED_SYLLABLES = [
    (101, "端", None, 1, None, "東", "平", "德", "紅"),
    (102, "定", None, 1, None, "東", "平", "徒", "紅"),
    (103, "見", None, 1, None, "東", "平", "古", "紅"),
    (104, "來", None, 1, None, "東", "平", "盧", "紅"),
    (201, "端", None, 1, None, "東", "平", "都", "紅"),
    (300, "疑", None, 1, None, "東", "平", None, None),
]
RARE_CHARACTERS = "".join(map(chr, range(0x3400, 0x3464)))
HEADWORDS = {
    101: "東菄鶇倲凍",
    102: "同仝童僮銅",
    103: "公功",
    104: "籠",
    201: "東蝀",
    300: RARE_CHARACTERS,
}
STORED_ENTRIES = [
    (headword_id, key, headword, f"sense of {headword}")
    for headword_id, (key, headword) in enumerate(
        (key, headword)
        for key, headwords in HEADWORDS.items()
        for headword in headwords
    )
]


def edition(edition_id, initials, entries):
    """Build an edition with one syllable per initial. Entries are key + headword, or CSV lines."""
    syllables = [
        f"{key},{initial},,一,,東,平," for key, initial in enumerate(initials, 1)
    ]
    lines = [
        text if "," in text else f"{text[0]},{text[1]},sense of {text[1]}"
        for text in entries
    ]
    return (edition_id, build_file_content(syllables), build_file_content(lines))


def test_corrects_only_invalid_syllable_using_other_books(spark, as_if_large):
    tones = {1: "平", 2: "平", 3: "平", 4: "平 "}
    syllables = [
        (key, "端", None, 1, None, "東", tone, "德", "紅")
        for key, tone in tones.items()
    ]
    syllables.append((5, "?", None, 4, None, "真", "", None, None))
    headwords = list(enumerate(["東", "凍", "凍", ""]))
    entries = [
        (key * 10 + i, key, headword, "") for key in tones for i, headword in headwords
    ]
    suggestions = corrections.suggest_corrections(
        table(spark, "syllables", syllables),
        table(spark, "headwords", entries),
        table(spark, "allowed_onsets", [("端", 1)]),
        table(spark, "allowed_finals", [("東", 1, None, "平")]),
    )
    assert rows(suggestions) == [
        (4, "tone", "平 ", "平", "端一東平 ", "端一東平", 5, 2, 0, 1, 1, 1)
    ]


def test_detects_and_corrects_injected_errors(spark, data_root):
    names = ("syllables", "headwords", "allowed_onsets", "allowed_finals")
    syllables_df, *rest = read_tables(spark, str(data_root / "sf0.1"), *names)
    domains = (
        phonology.INITIALS,
        [*phonology.ROUNDINGS, None],
        [1, 2, 3, 4],
        [*phonology.CHONGNIU_CLASSES, None],
        phonology.RHYMES,
        phonology.TONES,
    )
    rng = random.Random(7)
    syllables = [list(row) for row in rows(syllables_df)]
    expected = {}
    for row in rng.sample(syllables, 400):
        idx = rng.randrange(len(FEATURES))
        original = row[idx + 1]
        row[idx + 1] = rng.choice(
            [value for value in domains[idx] if value != original]
        )
        expected[row[0]] = (FEATURES[idx], "" if original is None else str(original))

    actual = corrections.suggest_corrections(
        table(spark, "syllables", syllables), *rest
    ).collect()

    is_correct = [
        expected[row.syllable_id] == (row.feature, row.suggested_value)
        for row in actual
        if row.syllable_id in expected
    ]
    assert sum(is_correct) >= 0.85 * len(expected)
    assert sum(is_correct) >= 0.97 * len(is_correct)
    # About 2% of syllables already contain an error, in addition to the 1% injected here.
    assert len(actual) <= 0.05 * len(syllables)


@pytest.mark.parametrize("seed, n_books, recall", [(21, 3, 0.5), (22, 15, 0.8)])
def test_suggestions_meet_precision_and_recall_thresholds(spark, seed, n_books, recall):
    collection = invented_books.SyntheticBookCollection(seed, n_books)
    expected = collection.plant_slips(share=0.02)
    suggestions = corrections.suggest_corrections(
        table(spark, "syllables", collection.syllables),
        table(spark, "headwords", collection.entries),
        table(spark, "allowed_onsets", collection.onsets),
        table(spark, "allowed_finals", collection.finals),
    )
    actual = set(rows(suggestions, "syllable_id", "feature", "suggested_value"))
    assert len(actual & expected) >= 0.9 * len(actual)
    assert len(actual & expected) >= recall * len(expected)
