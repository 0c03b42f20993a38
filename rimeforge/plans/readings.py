"""Shared character and syllable transformations that most other jobs build on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, length, min_by, struct

from rimeforge.operators.joins import (
    broadcast_if_small,
    join_characters,
    join_dimension,
)
from rimeforge.schemas import SYLLABLE_VALUES


def join_syllable_columns(
    headwords: DataFrame, syllables: DataFrame, *columns: str | Column
) -> DataFrame:
    """Add the given syllable columns to each entry, dropping entries with no matching syllable."""
    projected_syllables = syllables.select("syllable_id", *columns)
    return join_dimension(
        headwords, projected_syllables, "syllable_id", spread_by=["headword_id"]
    )


def drop_glosses(headwords: DataFrame) -> DataFrame:
    """Select only the ID and headword columns, to avoid reading or shuffling glosses."""
    return headwords.select("headword_id", "syllable_id", "headword")


def filter_single_characters(headwords: DataFrame) -> DataFrame:
    """Return the entries whose headword is a single code point, without their glosses."""
    return drop_glosses(headwords).filter(length("headword") == 1)


def with_entry_counts(df: DataFrame, headwords: DataFrame) -> DataFrame:
    """Add ``n_entries``, the number of entries for each row's ``syllable_id``.

    Entries are aggregated before the join, so syllables with many entries do not cause skew.
    """
    counts = headwords.groupBy("syllable_id").agg(count("*").alias("n_entries"))
    return df.join(counts, "syllable_id", "left").fillna(0, ["n_entries"])


def filter_polyphones(readings: DataFrame) -> DataFrame:
    """Filter a materialized table of distinct readings to headwords with multiple readings.

    Uses an aggregation and a join because a window would send all rows of a headword to one task.
    """
    polyphones = (
        readings.groupBy("headword").count().filter("count > 1").select("headword")
    )
    return join_dimension(readings, polyphones, "headword", "left_semi")


def get_home_syllables(headwords: DataFrame, syllables: DataFrame) -> DataFrame:
    """Return each ``character`` with the syllable of its first entry, as the struct ``home``.

    Orphan entries are ignored. There is at most one row per code point, so the result is suitable
    for ``join_characters``.
    """
    first_entries = (
        join_syllable_columns(filter_single_characters(headwords), syllables)
        .groupBy(col("headword").alias("character"))
        .agg(min_by("syllable_id", "headword_id").alias("syllable_id"))
    )
    return syllables.join(broadcast_if_small(first_entries), "syllable_id").select(
        "character", struct("syllable_id", *SYLLABLE_VALUES).alias("home")
    )


def with_home(
    df: DataFrame, character_homes: DataFrame, column: str, out: str
) -> DataFrame:
    """Add the home syllable of the character in ``column`` as struct ``out``, null if unmatched."""
    return join_characters(df, character_homes.toDF(column, out), column)
