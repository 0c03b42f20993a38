"""Map the phonological categories of each book to those of a base book.

Only characters with exactly one sound in a book and exactly one in the base book are compared.
If two base values mostly map to one value in a book, that book has merged them. If one base value
maps to two, the book has split it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from rimeforge.functions.sounds import sound
from rimeforge.operators.joins import join_dimension, with_known_size
from rimeforge.schemas import FEATURES
from rimeforge.sources.scratch import materialize

_CATEGORY_KEY = ["book_id", "feature", "base_value"]


def compute_sound_correspondences(
    syllables: DataFrame,
    headwords: DataFrame,
    book_entries: DataFrame,
    base_id: int | None = None,
) -> DataFrame:
    """Count matched headwords by non-base book, feature, ``base_value`` and ``book_value``.

    ``share`` is the fraction of the book's matched headwords with that base value. Values are
    strings, with the empty string for null. The base defaults to the book with the most distinct
    headwords, with ties broken by lowest id. Entries with no headword, syllable or book are ignored.
    """
    readings = materialize(
        _get_book_readings(syllables, headwords, book_entries), "book-readings"
    )
    if base_id is None:
        book_sizes = readings.groupBy("book_id").count()
        base_id = book_sizes.agg(
            min_by("book_id", struct(-col("count"), "book_id"))
        ).first()[0]
    unambiguous = readings.dropna(subset="sound")
    is_base = col("book_id") == lit(base_id)
    base = unambiguous.filter(is_base).select("headword", col("sound").alias("base"))
    matched = join_dimension(
        unambiguous.filter(~is_base), with_known_size(base, "base"), "headword"
    )

    value_pairs = (
        struct(
            lit(name).alias("feature"),
            _as_text(col("base")[name]).alias("base_value"),
            _as_text(col("sound")[name]).alias("book_value"),
        )
        for name in FEATURES
    )
    counts = (
        matched.select("book_id", inline(array(*value_pairs)))
        .groupBy(*_CATEGORY_KEY, "book_value")
        .agg(count("*").alias("n_headwords"))
    )
    counts = materialize(counts, "correspondences")
    totals = counts.groupBy(*_CATEGORY_KEY).agg(F.sum("n_headwords").alias("total"))
    return join_dimension(counts, totals, _CATEGORY_KEY).selectExpr(
        *counts.columns, "n_headwords / total AS share"
    )


def _get_book_readings(
    syllables: DataFrame, headwords: DataFrame, book_entries: DataFrame
) -> DataFrame:
    """Return the ``sound`` for each book and headword, or null if the book lists several."""
    entries = headwords.filter(col("headword") != "").drop("gloss")
    sounds = syllables.select("syllable_id", sound())
    unique_sound = when(F.min("sound") == F.max("sound"), F.min("sound"))
    return (
        join_dimension(entries, sounds, "syllable_id", spread_by=["headword_id"])
        .join(book_entries, "headword_id")
        .groupBy("book_id", "headword")
        .agg(unique_sound.alias("sound"))
    )


def _as_text(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(""))
