"""Resolve a batch of user lookups. Each distinct search term is evaluated once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    min_by,
    regexp_extract,
    struct,
    when,
)

from rimeforge import phonology
from rimeforge.functions.sounds import description, sound
from rimeforge.operators.joins import join_dimension, with_known_size
from rimeforge.operators.normalize import blank_to_null, decode_numeral, split_spelling
from rimeforge.operators.search import find_phrases
from rimeforge.plans.readings import (
    join_syllable_columns,
    get_home_syllables,
    with_entry_counts,
    with_home,
)
from rimeforge.schemas import FEATURES, SPELLERS
from rimeforge.sources.scratch import materialize

# Regex patterns for the parts of a well-formed description, in order.
_DESCRIPTION_PART_PATTERNS = {
    "initial": f"[{phonology.INITIALS}]",
    "rounding": f"[{phonology.ROUNDINGS}]?",
    "division": f"[{phonology.DIVISIONS}]",
    "chongniu": f"[{phonology.CHONGNIU_CLASSES}]?",
    "rhyme": f"[{phonology.RHYMES}{phonology.UNNUMBERED_RHYMES}]",
    "tone": f"[{phonology.TONES}]",
}
_DESCRIPTION_PATTERN = (
    r"\A"
    + "".join(f"({pattern})" for pattern in _DESCRIPTION_PART_PATTERNS.values())
    + r"\z"
)


def _filter_lookups(lookups: DataFrame, kind: str, min_length: int) -> DataFrame:
    return lookups.filter((col("lookup_kind") == kind) & (length("term") >= min_length))


def _get_distinct_terms(lookups: DataFrame, kind: str, min_length: int) -> DataFrame:
    return with_known_size(
        _filter_lookups(lookups, kind, min_length).select("term").distinct(), "terms"
    )


def lookup_headwords(
    lookups: DataFrame, headwords: DataFrame, syllables: DataFrame
) -> DataFrame:
    """Return each reading of each requested character, with its first gloss."""
    terms = (
        _filter_lookups(lookups, "headword", min_length=1)
        .groupBy("term")
        .agg(count_distinct("lookup_id").alias("n_lookups"))
        .transform(with_known_size, "terms")
    )
    entries = headwords.withColumnRenamed("headword", "term")
    matched_entries = join_dimension(entries, terms.select("term"), "term", "left_semi")
    readings = (
        join_syllable_columns(
            matched_entries, syllables, description().alias("description")
        )
        .groupBy("term", "description")
        .agg(
            count("*").alias("n_entries"),
            F.min("headword_id").alias("first_headword_id"),
            min_by("gloss", "headword_id").alias("gloss"),
        )
    )
    return (
        terms.join(readings, "term", "left")
        .fillna(0, ["n_entries"])
        .select(
            "term",
            "description",
            "n_lookups",
            "n_entries",
            "first_headword_id",
            "gloss",
        )
    )


def lookup_descriptions(
    lookups: DataFrame, syllables: DataFrame, headwords: DataFrame
) -> DataFrame:
    """Parse each requested description into features and count matching syllables and entries."""
    terms = _get_distinct_terms(lookups, "description", min_length=0)
    feature_columns = {
        name: when(
            col("well_formed"), regexp_extract("term", _DESCRIPTION_PATTERN, group)
        )
        for group, name in enumerate(_DESCRIPTION_PART_PATTERNS, 1)
    }
    parsed_terms = (
        terms.withColumn("well_formed", col("term").rlike(_DESCRIPTION_PATTERN))
        .withColumns(feature_columns)
        .transform(blank_to_null, ["rounding", "chongniu"])
        .transform(decode_numeral, "division", "division_no")
        .select("term", "well_formed", *FEATURES, sound())
    )
    counts_by_sound = (
        with_entry_counts(syllables, headwords)
        .groupBy(*FEATURES)
        .agg(count("*").alias("n_syllables"), F.sum("n_entries").alias("n_entries"))
        .select(sound(), "n_syllables", "n_entries")
    )
    results = join_dimension(parsed_terms, counts_by_sound, "sound", "left")
    return results.drop("sound").fillna(0, ["n_syllables", "n_entries"])


def lookup_spellings(
    lookups: DataFrame, syllables: DataFrame, headwords: DataFrame
) -> DataFrame:
    """Resolve each fanqie spelling to a sound and count the syllables with that sound.

    The initial comes from the upper speller's home syllable, and the remaining features from the
    lower speller's.
    """
    terms = _get_distinct_terms(lookups, "spelling", min_length=2)
    character_homes = materialize(get_home_syllables(headwords, syllables), "homes")
    derived_sound = when(
        col("upper").isNotNull() & col("lower").isNotNull(),
        struct("upper.initial", *(f"lower.{name}" for name in FEATURES[1:])),
    )
    sounds = (
        split_spelling(terms, "term", SPELLERS)
        .transform(with_home, character_homes, "upper_speller", "upper")
        .transform(with_home, character_homes, "lower_speller", "lower")
        .select("term", *SPELLERS, derived_sound.alias("sound"))
    )
    counts_by_sound = syllables.groupBy(*FEATURES).count().select(sound(), "count")
    return join_dimension(sounds, counts_by_sound, "sound", "left").select(
        "term",
        *SPELLERS,
        description(col("sound")).alias("description"),
        coalesce("count", lit(0)).alias("n_syllables"),
    )


def search_glosses(lookups: DataFrame, headwords: DataFrame) -> DataFrame:
    """For each search phrase, count the entries and distinct headwords whose gloss contains it."""
    terms = _get_distinct_terms(lookups, "gloss", min_length=1)
    entries = headwords.select("headword_id", "headword", "gloss")
    match_counts = (
        find_phrases(entries, "headword_id", "gloss", terms)
        .groupBy("term")
        .agg(
            count("*").alias("n_entries"),
            count_distinct("headword").alias("n_headwords"),
            F.min("headword_id").alias("first_headword_id"),
        )
    )
    return terms.join(match_counts, "term", "left").fillna(
        0, ["n_entries", "n_headwords"]
    )
